"""Readers for landed tables, always with a fixed schema and no inference.

The footers of all Parquet files are merged and checked against the expected
schema before any row is read, so a file with other columns or types fails the
read instead of producing rows.  JSON lines are read in FAILFAST mode with the
same schema.

Merged footers hide a file that lacks a column.  Readers therefore fill absent
columns with a value that real data does not hold, and a file in which it
appears fails the read.  Row-group statistics rule that value out, so the
check of a batch read skips the data of complete files.  Streams and JSON lines
are checked row by row as they are read.
"""

from __future__ import annotations

from pyspark.errors import PySparkException as SparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ventwatch import schemas


class SchemaMismatch(ValueError):
    """A landed file does not have the fixed schema of its table."""


#: What an absent column of each type is filled with, as a SQL literal.  Booleans, doubles and
#: arrays have no value to spare; absent columns of these types read as null.
ABSENT = {
    T.StringType(): "'\uffff absent column \uffff'",
    T.LongType(): "-9223372036854775808L",
    T.IntegerType(): "int(-2147483648)",
    T.TimestampType(): "timestamp'0001-01-01 00:00:00Z'",
}


def _marking(schema: T.StructType) -> T.StructType:
    """``schema`` with a default for columns that a file lacks."""
    return T.StructType([
        T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": ABSENT[f.dataType]} if f.dataType in ABSENT else {})
        for f in schema.fields])


def _is_absent(field: T.StructField):
    return F.col(field.name) == F.expr(ABSENT[field.dataType])


def require_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fail on rows of files that lack a column; ``df`` was read with :func:`_marking`."""
    def checked(field):
        error = F.raise_error(F.lit(f"a landed file has no column {field.name}")).cast(field.dataType)
        return F.when(_is_absent(field), error).otherwise(F.col(field.name)).alias(field.name)
    return df.select(*[checked(f) if f.dataType in ABSENT else F.col(f.name) for f in schema.fields])


def read_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Files landing under ``path`` as a stream; one that lacks a column stops it."""
    return require_columns(spark.readStream.schema(_marking(schema)).options(**options).format(fmt).load(path), schema)


def _strip_nullability(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema.fields]


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               streaming: bool = False) -> DataFrame:
    """Read ``path`` with ``schema``; raise :class:`SchemaMismatch` if it differs."""
    if fmt == "parquet":
        try:  # reads every file's footer, in Spark tasks
            landed = spark.read.option("mergeSchema", "true").parquet(path)
            found = landed.schema
        except SparkException as error:
            raise SchemaMismatch(f"{path}: its files have columns of different types") from error
        if _strip_nullability(found) != _strip_nullability(schema):
            raise SchemaMismatch(
                f"{path}: expected {schema.simpleString()}, found {found.simpleString()}")
        if streaming:
            return read_stream(spark, path, schema)
        if len(landed.inputFiles()) > 1:
            marked = spark.read.schema(_marking(schema)).parquet(path)
            for field in schema.fields:
                if field.dataType in ABSENT and not marked.where(_is_absent(field)).isEmpty():
                    raise SchemaMismatch(f"{path}: a file has no column {field.name}")
        return spark.read.schema(schema).parquet(path)
    if fmt in ("json", "jsonl"):
        strict = {"mode": "FAILFAST", "allowSingleQuotes": "false"}
        if streaming:
            return read_stream(spark, path, schema, "json", **strict)
        return require_columns(spark.read.schema(_marking(schema)).options(**strict).json(path), schema)
    raise ValueError(f"unsupported format {fmt!r}")


def read_messages_raw(spark: SparkSession, path: str, fmt: str = "parquet",
                      streaming: bool = False) -> DataFrame:
    """Every delivered message row as landed, repeated deliveries included."""
    return read_table(spark, path, schemas.MESSAGES, fmt, streaming)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per distinct msg_id: msg_id, recv_ts, topic, payload as stored.

    A repeated delivery repeats the whole row, so any copy stands for all.
    """
    return read_messages_raw(spark, path, fmt).dropDuplicates(["msg_id"])


def read_table_catalog(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.TABLE_CATALOG)


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.SUBSCRIPTIONS)


def read_register_polls(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.REGISTER_POLLS)


def read_register_map(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.REGISTER_MAP)


def read_tagged_rows(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.TAGGED_ROWS)
