"""Ingest quality and fleet overview aggregates.

All of these are grouped aggregations with partial (map-side) aggregation,
so a hot node or table only ever sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwatch.functions.timecols import floor_seconds, utc_day

# Relative standard error of the distinct-count sketches: 1% keeps the
# estimate well inside a 5% error bound.
SKETCH_RSD = 0.01


def readings_partition_counts(readings: DataFrame) -> DataFrame:
    """Rows, nodes and time bounds per stored (table_name, day)."""
    return (readings.groupBy("table_name", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("node_id").alias("nodes"),
                 F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts")))


def metric_name_collisions(decls: DataFrame) -> DataFrame:
    """Tables declared under two or more distinct raw metric names."""
    per_name = (decls.groupBy("table_name", "metric_name")
                .agg(F.count(F.lit(1)).alias("declarations"),
                     F.min("recv_ts").alias("first_recv_ts")))
    multi = (per_name.groupBy("table_name").agg(F.count(F.lit(1)).alias("names"))
             .where(F.col("names") > 1).select("table_name"))
    return per_name.join(multi, "table_name", "left_semi")


def catalog_type_conflicts(decls: DataFrame, catalog: DataFrame) -> DataFrame:
    """Declarations whose type differs from their catalog table's type."""
    cat = catalog.select("table_name", F.col("column_type").alias("table_type"))
    return (decls.groupBy("table_name", F.col("column_type").alias("declared_type"))
            .agg(F.count(F.lit(1)).alias("declarations"), F.min("msg_id").alias("first_msg_id"))
            .join(cat, "table_name")
            .where(F.col("declared_type") != F.col("table_type"))
            .select("table_name", "declared_type", "table_type", "declarations", "first_msg_id"))


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Rejected messages and metrics per arrival day and message type."""
    kind = F.when(F.col("pos").isNull(), F.lit("message")).otherwise(F.lit("metric"))
    return (rejects.groupBy(utc_day(F.col("recv_ts")).alias("day"), "msg_type", kind.alias("kind"))
            .agg(F.count(F.lit(1)).alias("rejects")))


def approx_distinct_devices_daily(sensor: DataFrame) -> DataFrame:
    """Distinct non-empty devices per (day, node) with sensor_data.

    A node has few devices, so naming each once takes far less memory than a sketch of
    its own (13 KB) for every node and day, and gives the exact number.
    """
    device = F.when(F.col("device_id") != "", F.col("device_id")).alias("device")
    return (sensor.select("day", "node_id", device).distinct()
            .groupBy("day", "node_id").agg(F.count("device").alias("devices")))


def approx_active_nodes_hourly(routed: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct nodes and exact message count per UTC hour."""
    rows = (routed.where(F.col("node_id") != "")
            .select("msg_id", "recv_ts", "node_id").dropDuplicates(["msg_id"]))
    return (rows.groupBy(floor_seconds(F.col("recv_ts"), 3600).alias("hour_start"))
            .agg(F.approx_count_distinct("node_id", rsd).alias("nodes"),
                 F.count(F.lit(1)).alias("messages")))
