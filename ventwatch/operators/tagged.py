"""Tagged rows: tags, typed fields and a timestamp appended to wide tables.

A store table is created on first use: its columns are the tag keys
(STRING) and field names of its rows, and a field's type is fixed by its
earliest present occurrence (a number makes it DOUBLE, a text STRING).  A row
whose field value cannot be cast to the column type is dropped.

The per-table column types are a small aggregate (one entry per column);
they are joined back to the rows as one map per table on ``table_name``, so
the per-row check is a narrow higher-order function.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first_entries(arr: Column, key: str) -> Column:
    """Entries of ``arr`` whose ``key`` does not occur earlier in the array."""
    keys = F.transform(arr, lambda e: e[key])
    return F.filter(arr, lambda e, i: F.array_position(keys, e[key]) == i + 1)


def normalized_rows(rows: DataFrame) -> DataFrame:
    """Tags and fields with repeated names removed (first wins) and absent fields dropped."""
    fields = F.filter(_first_entries(F.col("fields"), "name"),
                      lambda f: f["name"].isNotNull() & (f["num"].isNotNull() | f["text"].isNotNull()))
    tags = F.filter(_first_entries(F.col("tags"), "key"), lambda t: t["key"].isNotNull())
    return rows.select("table_name", "ts", tags.alias("tags"), fields.alias("fields"))


def column_stats(rows: DataFrame) -> DataFrame:
    """Per table and column: kind, type, first ts and first array position.

    The earliest occurrence is a ``min`` over (ts, position, is_text), so a
    field's type comes from its earliest present value and the table's
    columns can be ordered by first appearance.
    """
    n = normalized_rows(rows)
    tags = (n.select("table_name", "ts", F.posexplode("tags").alias("p", "t"))
            .groupBy("table_name", F.col("t.key").alias("column_name"))
            .agg(F.min(F.struct("ts", "p")).alias("first"))
            .select("table_name", "column_name", F.lit("tag").alias("kind"),
                    F.lit("STRING").alias("column_type"),
                    F.col("first.ts").alias("first_ts"), F.col("first.p").alias("first_pos")))
    fields = (n.select("table_name", "ts", F.posexplode("fields").alias("p", "f"))
              .groupBy("table_name", F.col("f.name").alias("column_name"))
              .agg(F.min(F.struct("ts", "p", F.col("f.num").isNull().alias("is_text")))
                   .alias("first"))
              .select("table_name", "column_name", F.lit("field").alias("kind"),
                      F.when(F.col("first.is_text"), F.lit("STRING")).otherwise(F.lit("DOUBLE"))
                      .alias("column_type"),
                      F.col("first.ts").alias("first_ts"), F.col("first.p").alias("first_pos")))
    return tags.unionByName(fields)


def tagged_table_columns(rows: DataFrame) -> DataFrame:
    """Every column each store table gets, with kind, type and first appearance."""
    return column_stats(rows).drop("first_pos")


def field_type_maps(columns: DataFrame) -> DataFrame:
    """One row per table: map of field name to column type."""
    return (columns.where(F.col("kind") == "field")
            .groupBy("table_name")
            .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "column_type")))
                 .alias("field_types")))


def check_rows(rows: DataFrame, type_maps: DataFrame) -> DataFrame:
    """Rows with ``bad`` set to the first field whose value does not fit its column."""
    n = normalized_rows(rows).join(type_maps, "table_name", "left")

    def misfit(f):
        t = F.try_element_at(F.col("field_types"), f["name"])
        return (((t == "DOUBLE") & f["num"].isNull()) | ((t == "STRING") & f["num"].isNotNull()))

    bad = F.get(F.filter("fields", misfit), 0)
    return n.withColumn("bad", bad)


def tagged_row_rejects(checked: DataFrame) -> DataFrame:
    """Rows the store drops, with the first offending field and its text."""
    return (checked.where(F.col("bad").isNotNull())
            .select("table_name", "ts", F.col("bad.name").alias("column_name"),
                    F.when(F.col("bad.num").isNull(), F.col("bad.text")).alias("bad_text")))


class StoreColumn(NamedTuple):
    """Where a tag or field of the rows is stored, and as DOUBLE or STRING."""

    name: str
    source: str
    is_field: bool
    kind: str


def append_rows(checked: DataFrame, table: str, plan: Sequence[StoreColumn]) -> DataFrame:
    """Kept rows of ``table`` widened to ts and one column per entry of ``plan``."""
    kept = checked.where((F.col("table_name") == table) & F.col("bad").isNull())
    tags = F.map_from_entries("tags")
    numbers, texts = (F.map_from_entries(F.transform("fields", lambda f: F.struct(f["name"], f[part])))
                      for part in ("num", "text"))
    return kept.select("ts", *[
        F.try_element_at(tags if not column.is_field else numbers if column.kind == "DOUBLE" else texts,
                         F.lit(column.source)).alias(column.name) for column in plan])
