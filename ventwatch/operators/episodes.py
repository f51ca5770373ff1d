"""Alarm episodes: unbroken runs of active alarm readings per node and metric.

A busy node may send a large share of all readings, so none is ordered as a whole.
Readings are ordered within an hour; a small summary per hour tells the next one
whether an alarm was active and how many episodes had begun before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventwatch.operators import rules


def alarm_readings(metrics: DataFrame) -> DataFrame:
    """Numeric alarm readings of nodes, whether they are ``active``, and their truncated ``code``."""
    whole = F.coalesce(F.col("value_long").cast("string"), rules.truncated(F.col("value_double")).cast("string"))
    code = F.when(F.col("value_kind") == "int", whole).otherwise(
        F.coalesce(F.col("value_double").try_cast("bigint").cast("string"), whole))
    return (metrics.where((F.col("msg_type") == "NDATA") & F.col("metric_name").contains(rules.ALARMS_NAME)
                          & F.col("value_kind").isin("int", "float"))
            .select("node_id", "metric_name", "recv_ts", "msg_id", "pos",
                    rules.alarm_is_active().alias("active"), code.alias("code")))


def alarm_episodes(metrics: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """When each alarm began and cleared, and how many readings and codes reported it."""
    series = ["node_id", "metric_name"]
    rows = alarm_readings(metrics).withColumn(
        "bucket", F.floor(F.unix_micros("recv_ts") / (bucket_seconds * 1_000_000)))
    at = F.struct("recv_ts", "msg_id", "pos")
    in_bucket = Window.partitionBy(*series, "bucket").orderBy("recv_ts", "msg_id", "pos")
    marked = rows.withColumn("before", F.lag("active").over(in_bucket))

    # starts within the bucket do not depend on earlier ones, but for its first reading
    inside = F.coalesce((F.col("active") & ~F.col("before")).cast("long"), F.lit(0))
    buckets = marked.groupBy(*series, "bucket").agg(
        F.min_by("active", at).alias("first"), F.max_by("active", at).alias("last"), F.sum(inside).alias("inside"))
    by_bucket = Window.partitionBy(*series).orderBy("bucket")
    begins = (F.col("first") & ~F.coalesce(F.lag("last").over(by_bucket), F.lit(False))).cast("long")
    known = (buckets.withColumn("begins", begins)
             .withColumn("earlier", F.sum(F.col("begins") + F.col("inside")).over(by_bucket) - F.col("inside"))
             .select(*series, "bucket", "earlier"))
    numbered = (marked.withColumn("started", F.sum(inside).over(in_bucket))
                .join(known, [*series, "bucket"])
                .withColumn("episode", F.col("earlier") + F.col("started")).where("episode > 0"))

    codes = (numbered.groupBy(*series, "episode", "active", F.when(F.col("active"), F.col("code")).alias("code"))
             .agg(F.min(at).alias("first"), F.count("*").alias("n")))
    found = codes.groupBy(*series, "episode").agg(
        F.min(F.when(F.col("active"), F.col("first"))).alias("start"),
        F.min(F.when(~F.col("active"), F.col("first.recv_ts"))).alias("end_ts"),
        F.sum(F.when(F.col("active"), F.col("n"))).alias("readings"), F.count_if("active").alias("codes"))
    return found.select(F.col("start.msg_id").alias("start_msg_id"), F.col("start.pos").alias("start_pos"), *series,
                        F.col("start.recv_ts").alias("start_ts"), "end_ts", "readings", "codes")
