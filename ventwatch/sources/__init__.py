"""Fixed-schema readers for the landed tables."""

from ventwatch.sources.tables import (
    SchemaMismatch,
    read_messages,
    read_messages_raw,
    read_register_map,
    read_register_polls,
    read_subscriptions,
    read_table,
    read_table_catalog,
    read_tagged_rows,
)

__all__ = [
    "SchemaMismatch",
    "read_messages",
    "read_messages_raw",
    "read_register_map",
    "read_register_polls",
    "read_subscriptions",
    "read_table",
    "read_table_catalog",
    "read_tagged_rows",
]
