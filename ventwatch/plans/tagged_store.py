"""Wide store tables for tagged rows, with a register of their columns.

A table's folder holds ``rows`` (partitioned by day), ``columns`` and ``rejects``.  The
register tells for every column which tag or field it holds and as what type.  It is
extended before any row is written, so an append that fails can be run again, and a table
whose first rows were all refused can still be read and appended to.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ventwatch.functions.timecols import utc_day
from ventwatch.operators import tagged
from ventwatch.operators.tagged import StoreColumn
from ventwatch.session import exists

REGISTER = "position int, name string, source string, is_field boolean, kind string"


def stored_columns(spark: SparkSession, path: str) -> list[StoreColumn]:
    """The registered columns of a table, oldest first; none if it does not exist yet."""
    if not exists(spark, f"{path}/columns"):
        return []
    rows = spark.read.schema(REGISTER).parquet(f"{path}/columns").orderBy("position").collect()
    return [StoreColumn(r["name"], r["source"], r["is_field"], r["kind"]) for r in rows]


def new_columns(wanted: Iterable[tuple[str, str, str]], known: Sequence[StoreColumn]) -> list[StoreColumn]:
    """Columns for ``(source, tag or field, type)`` triples that a table does not have yet.

    A field that is named like a tag gets a name of its own, and as column names cannot
    differ in case alone, one that would is numbered (``Price_2``).
    """
    columns = list(known)
    for source, kind, column_type in wanted:
        is_field = kind == "field"
        if any((c.source, c.is_field) == (source, is_field) for c in columns):
            continue
        like_tag = is_field and any(c.source == source for c in columns)
        base = f"{source}_field" if like_tag else source
        taken, name, n = {"ts", "day", *(c.name.lower() for c in columns)}, base, 1
        while name.lower() in taken:
            n += 1
            name = f"{base}_{n}"
        columns.append(StoreColumn(name, source, is_field, column_type))
    return columns[len(known):]


def append(spark: SparkSession, rows: DataFrame, table: str, path: str) -> DataFrame:
    """Append the rows of ``table`` to its store table at ``path`` and return the whole table.

    Columns that exist keep their types.  A row with a value that does not fit its column
    is not stored but goes to the table's rejects.
    """
    own = rows.where(F.col("table_name") == table)
    found = (tagged.column_stats(own).orderBy(F.desc("kind"), "first_ts", "first_pos", "column_name")
             .select("column_name", "kind", "column_type").collect())
    known = stored_columns(spark, path)
    added = new_columns(map(tuple, found), known)
    if added:
        numbered = [(len(known) + i, *column) for i, column in enumerate(added)]
        spark.createDataFrame(numbered, REGISTER).coalesce(1).write.mode("append").parquet(f"{path}/columns")
    plan = [*known, *added]
    types = spark.createDataFrame([(table, {c.source: c.kind for c in plan if c.is_field})],
                                  "table_name string, field_types map<string, string>")
    checked = tagged.check_rows(own, F.broadcast(types))
    tagged.tagged_row_rejects(checked).write.mode("append").parquet(f"{path}/rejects")
    wide = tagged.append_rows(checked, table, plan).withColumn("day", utc_day(F.col("ts")))
    (wide.repartition("day", F.hour("ts")).sortWithinPartitions("day", "ts")
     .write.mode("append").partitionBy("day").parquet(f"{path}/rows"))
    return read_table(spark, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The whole table: ``ts``, its tags and its fields; columns a row does not have are null."""
    columns = sorted(stored_columns(spark, path), key=lambda c: c.is_field)
    kinds = {"DOUBLE": T.DoubleType(), "STRING": T.StringType()}
    schema = T.StructType([T.StructField("ts", T.TimestampType()),
                           *[T.StructField(c.name, kinds[c.kind]) for c in columns], T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(f"{path}/rows").drop("day")


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rows that were refused, with the first field that did not fit."""
    return spark.read.schema("table_name string, ts timestamp, column_name string, bad_text string").parquet(f"{path}/rejects")
