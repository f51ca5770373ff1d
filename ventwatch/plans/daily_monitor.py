"""The node monitor run day by day, each run starting from the registry the last one stored.

A run reads one arrival day's messages and the registry of live nodes, and writes the
registry as it stands after the day, with the day's findings.  Every day has folders of
its own, which a repeated run overwrites, so repeating a day changes nothing.

Tables below ``out``: ``registry``, ``unregistered_data`` and ``node_deaths``, one
``day=`` folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventwatch.functions.timecols import ts_literal, utc_day
from ventwatch.operators import ingest, lifecycle
from ventwatch.session import stage

REGISTRY = "node_id string, birth_ts timestamp, birth_msg_id long"


def stored_days(spark: SparkSession, table: str) -> list[str]:
    """The days that a table below ``out`` has a folder for, whether or not it holds rows."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/day=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().getName().removeprefix("day=") for status in found or [])


def run_day(spark: SparkSession, messages: DataFrame, day: dt.date, out: str, min_uptime_minutes: int = 5) -> None:
    """Monitor the messages that arrived on ``day``, going on from the last registry before it."""
    start = dt.datetime(day.year, day.month, day.day)
    arrived = messages.where((F.col("recv_ts") >= ts_literal(start))
                             & (F.col("recv_ts") < ts_literal(start + dt.timedelta(days=1))))
    routed = ingest.route_messages(arrived)
    before = [name for name in stored_days(spark, f"{out}/registry") if name < day.isoformat()]
    registry = (spark.read.schema(REGISTRY).parquet(f"{out}/registry/day={before[-1]}") if before
                else spark.createDataFrame([], REGISTRY))
    carried = registry.select("node_id", F.col("birth_ts").alias("recv_ts"), F.col("birth_msg_id").alias("msg_id"),
                              F.lit("NBIRTH").alias("msg_type"))
    sessions = stage(lifecycle.node_sessions(
        routed.select("node_id", "recv_ts", "msg_id", "msg_type").unionByName(carried)), spark, "day-sessions")
    for name, rows in (("unregistered_data", lifecycle.unregistered_data(routed, sessions)),
                       ("node_deaths", lifecycle.node_deaths(sessions, min_uptime_minutes)),
                       ("registry", lifecycle.registered_nodes(sessions))):  # last: it marks the day as done
        rows.write.mode("overwrite").parquet(f"{out}/{name}/day={day.isoformat()}")


def run_days(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Run every day that has messages, in order, and return :func:`registries`."""
    for row in messages.select(utc_day(F.col("recv_ts")).alias("day")).distinct().orderBy("day").collect():
        run_day(spark, messages, row["day"], out)
    return registries(spark, out)


def registries(spark: SparkSession, out: str) -> DataFrame:
    """The registry after each day; ``carried`` tells nodes whose birth arrived on an earlier one."""
    columns = f"{REGISTRY}, day date"
    if not stored_days(spark, f"{out}/registry"):
        stored = spark.createDataFrame([], columns)
    else:
        stored = spark.read.schema(columns).parquet(f"{out}/registry")
    return stored.select("day", "node_id", "birth_ts", "birth_msg_id", (utc_day(F.col("birth_ts")) < F.col("day")).alias("carried"))


def findings(spark: SparkSession, out: str, name: str) -> DataFrame:
    """All days' ``unregistered_data`` or ``node_deaths``."""
    return spark.read.parquet(f"{out}/{name}").drop("day")
