"""The store's naming and typing rules for per-metric tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared dataType to column type; any other non-empty text is STRING.
DATA_TYPE_COLUMN = {
    "Float": "DOUBLE",
    "Double": "DOUBLE",
    "UInt64": "LONG",
    "Int": "INT",
    "Boolean": "BOOLEAN",
    "String": "STRING",
}

COLUMN_TYPES = ("DOUBLE", "LONG", "INT", "BOOLEAN", "STRING")
NUMERIC_TYPES = ("DOUBLE", "LONG", "INT", "BOOLEAN")


def table_name(metric_name: Column) -> Column:
    """Drop through the first ``/``, lowercase, one ``_`` per other character."""
    cut = F.instr(metric_name, "/")
    rest = F.when(cut > 0, metric_name.substr(cut + 1, F.lit(2 ** 31 - 1))).otherwise(metric_name)
    return F.lower(F.regexp_replace(rest, "[^A-Za-z0-9_]", "_"))  # only ASCII is left to lower


def column_type(data_type: Column, value_kind: Column) -> Column:
    """Column type from the declared dataType, or from the value when it is empty."""
    expr = None
    for declared, ctype in DATA_TYPE_COLUMN.items():
        cond = data_type == declared
        expr = F.when(cond, F.lit(ctype)) if expr is None else expr.when(cond, F.lit(ctype))
    by_kind = (F.when(value_kind == "bool", F.lit("BOOLEAN"))
               .when(value_kind == "int", F.lit("LONG"))
               .when(value_kind == "float", F.lit("DOUBLE"))
               .otherwise(F.lit("STRING")))
    return (expr.when(data_type.isNull() | (data_type == ""), by_kind)
            .otherwise(F.lit("STRING")))


def value_column(ctype: Column) -> Column:
    """``status`` for STRING tables, ``value`` otherwise."""
    return F.when(ctype == "STRING", F.lit("status")).otherwise(F.lit("value"))
