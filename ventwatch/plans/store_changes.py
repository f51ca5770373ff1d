"""Changes to a store that :func:`ventwatch.plans.ingest_job.ingest_messages` has written.

``retype_metric_tables`` corrects the column type of metric tables.  ``store_unit_polls`` adds
the register readings of ventilation units.  Both work out what the affected folders must hold
from the messages, the polls and the stored readings, never from the folders they replace, so
running a job again, also after it was stopped part-way, ends in the same store.

Unit readings have a table of their own, ``unit_readings``, as they are keyed by poll and not
by message; :func:`stored_readings` shows both kinds together.  A full ingest into the same
store starts it afresh: run both jobs again after one.  Also store the polls again after
retyping a table that holds unit readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventwatch import schemas
from ventwatch.functions import naming
from ventwatch.functions.timecols import utc_day
from ventwatch.operators import ingest, registers
from ventwatch.operators.common import bounded_broadcast
from ventwatch.plans import ingest_job
from ventwatch.plans.ingest_job import IngestFrames
from ventwatch.session import exists, partition_values, stage

COLUMN_TYPES = ("DOUBLE", "LONG", "INT", "BOOLEAN", "STRING")
UNIT_READINGS = ("cycle_id long, op string, address int, table_name string, day date, timestamp timestamp, "
                 "node_id string, value_double double, status string")


def _table(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def stored_readings(spark: SparkSession, store: str) -> DataFrame:
    """All readings of a store: those from messages and, without msg_id, those of polled units."""
    readings, units = ingest_job.read_readings(spark, _table(store, "readings")), _table(store, "unit_readings")
    if not exists(spark, units):
        return readings
    polled = spark.read.schema(UNIT_READINGS).parquet(units).drop("cycle_id", "op", "address")
    polled = polled.select("*", F.col("table_name").alias("metric_name"), F.lit("").alias("device_id"))
    return readings.unionByName(polled, allowMissingColumns=True)


def refresh_sensor_data(spark: SparkSession, store: str, days: list) -> None:
    """Bring the given days of sensor_data in line with the store's readings."""
    in_days = F.col("day").isin(days)
    rows = ingest.sensor_data(stored_readings(spark, store).where(in_days))
    path = _table(store, "sensor_data")
    ingest_job.write_by_day(rows, path, dynamic=True)
    ingest_job.empty_vanished(spark.read.schema(schemas.SENSOR_DATA).parquet(path).where(in_days), rows, ["day"])


def retype_metric_tables(spark: SparkSession, store: str, raw_messages: DataFrame, corrections: dict[str, str],
                         time_unit: str = "s") -> DataFrame:
    """Give the tables named in ``corrections`` their new column types.

    Readings, sensor_data, catalog types and quarantine end up as if ingest had found these
    tables with the new types: readings the old type had refused are stored, stored ones that
    do not fit the new type move to the quarantine.  ``raw_messages`` is the whole history the
    store was made from.  A name that the catalog lacks is a ``KeyError`` and an unknown type a
    ``ValueError``; both leave the store as it is.  Returns the tables' readings.
    """
    wrong = sorted(set(corrections.values()) - set(COLUMN_TYPES))
    if wrong:
        raise ValueError(f"no column type {', '.join(map(repr, wrong))}; choose from {', '.join(COLUMN_TYPES)}")
    named = F.col("table_name").isin(list(corrections))
    catalog = stage(ingest_job.read_catalog(spark, store), spark, "catalog")
    missing = set(corrections) - {row["table_name"] for row in catalog.where(named).select("table_name").collect()}
    if missing:
        raise KeyError(f"no metric table named {', '.join(map(repr, sorted(missing)))}")

    column_type = F.col("column_type")
    for name, new_type in corrections.items():
        column_type = F.when(F.col("table_name") == name, new_type).otherwise(column_type)
    retyped = (catalog.withColumn("column_type", column_type)
               .withColumn("value_column", naming.value_column(F.col("column_type"))))
    decoded = stage(IngestFrames.decode(raw_messages, time_unit, ingest.STORE_TYPES), spark, "decoded")
    frames = IngestFrames(spark, decoded, retyped)

    path = _table(store, "readings")
    rebuilt = stage(frames.readings().where(named), spark, "rebuilt")
    ingest_job.write_readings(rebuilt, path, dynamic=True)
    ingest_job.empty_vanished(ingest_job.read_readings(spark, path).where(named), rebuilt, ["table_name", "day"])
    frames.rejects().write.mode("overwrite").parquet(_table(store, "rejects"))
    folders = [f"{path}/table_name={name}" for name in corrections]
    days = {dt.date.fromisoformat(day) for folder in folders if exists(spark, folder)
            for day in partition_values(spark, folder, "day")}
    if days:
        refresh_sensor_data(spark, store, sorted(days))
    changed = retyped.join(catalog.select("table_name", "column_type"), ["table_name", "column_type"], "left_anti")
    ingest_job.change_catalog(spark, store, changed)
    return ingest_job.read_readings(spark, path).where(named).select(*schemas.READING_COLUMNS)


def store_unit_polls(spark: SparkSession, store: str, decoded_polls: DataFrame) -> DataFrame:
    """Add decoded register polls to a store, one metric table per register field.

    Modes are stored as their labels in STRING tables, other fields in DOUBLE tables, which
    also join sensor_data under the unit's name.  Tables the catalog lacks are added to it;
    readings whose table has another type go to ``unit_rejects``.  The polls replace those
    stored for the same days, so pass whole days.  Returns all unit readings of the store.
    """
    is_mode = F.col("field").isin(list(registers.LABELLED_FIELDS))
    units = decoded_polls.where("field is not null and raw is not null and error_code is null").select(
        "cycle_id", "op", "address", F.col("field").alias("table_name"), utc_day(F.col("poll_ts")).alias("day"),
        F.col("poll_ts").alias("timestamp"), F.col("unit_id").alias("node_id"),
        F.when(~is_mode, F.col("value")).alias("value_double"), F.when(is_mode, F.col("label")).alias("status"),
        F.when(is_mode, "STRING").otherwise("DOUBLE").alias("unit_type"))
    units = stage(units, spark, "unit_readings")
    catalog = stage(ingest_job.read_catalog(spark, store), spark, "catalog")
    added = (units.groupBy("table_name", F.col("unit_type").alias("column_type"))
             .agg(F.min("timestamp").alias("first_recv_ts")).join(catalog, "table_name", "left_anti"))
    ingest_job.change_catalog(spark, store, added.select(
        "table_name", "column_type", naming.value_column(F.col("column_type")).alias("value_column"),
        F.lit("register").alias("source"), "first_recv_ts", F.lit(None).cast("long").alias("first_msg_id")))

    types = bounded_broadcast(catalog.select("table_name", "column_type"))
    checked = units.join(types, "table_name", "left")
    fits = F.coalesce("column_type", "unit_type") == F.col("unit_type")
    days = [row["day"] for row in units.select("day").distinct().collect()]
    in_days = F.col("day").isin(days)
    reason = F.concat(F.lit("a "), "unit_type", F.lit(" reading clashes with table type "), "column_type")
    kept = checked.where(fits).drop("unit_type", "column_type")
    refused = checked.where(~fits).withColumn("reason", reason).drop("unit_type", "column_type")
    for rows, name, schema in ((kept, "unit_readings", UNIT_READINGS),
                               (refused, "unit_rejects", f"{UNIT_READINGS}, reason string")):
        path = _table(store, name)
        (rows.repartition("table_name", "day", F.hour("timestamp")).sortWithinPartitions("table_name", "day", "timestamp")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_name", "day").parquet(path))
        ingest_job.empty_vanished(spark.read.schema(schema).parquet(path).where(in_days), rows, ["table_name", "day"])
    if days:
        refresh_sensor_data(spark, store, days)
    return spark.read.schema(UNIT_READINGS).parquet(_table(store, "unit_readings")).select(
        "cycle_id", "op", "address", "table_name", "day", "timestamp", "node_id", "value_double", "status")
