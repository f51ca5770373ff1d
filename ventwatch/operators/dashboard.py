"""Dashboard queries over stored readings, sensor_data and node_data.

Time-range queries add a ``day`` predicate next to the timestamp predicate so
that day-partitioned tables are pruned; top-k queries use ``orderBy`` with
``limit`` (planned as TakeOrderedAndProject, a per-task top-k then a merge).
Ties on timestamp are broken by (msg_id, pos) in the same direction.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ventwatch.functions.timecols import UTC, as_utc, ms_literal, resolve_range

DEFAULT_HOURS = 24
DEFAULT_LIMIT = 100


def _day_range(lo_ms: int, hi_ms: int | None) -> Column:
    lo_day = F.lit(as_utc_ms(lo_ms).date().isoformat()).cast("date")
    if hi_ms is None:
        return F.col("day") >= lo_day
    hi_day = F.lit(as_utc_ms(hi_ms).date().isoformat()).cast("date")
    return F.col("day").between(lo_day, hi_day)


def as_utc_ms(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


def _time_window(df: DataFrame, lo_ms: int, hi_ms: int | None) -> DataFrame:
    cond = F.col("timestamp") >= ms_literal(lo_ms)
    if hi_ms is not None:
        cond = cond & (F.col("timestamp") <= ms_literal(hi_ms))
    if "day" in df.columns:
        cond = cond & _day_range(lo_ms, hi_ms)
    return df.where(cond)


def _check_non_negative(**values) -> None:
    for name, value in values.items():
        if value is None or value < 0:
            raise ValueError(f"{name} must be a non-negative number, not {value!r}")


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("timestamp").desc(), F.col("msg_id").desc(), F.col("pos").desc())


def _newest_rows(rows: DataFrame, limit: int, days: list[dt.date] | None) -> DataFrame:
    """The newest ``limit`` rows.

    ``days`` are the day folders of a stored table, newest first.  With them only as many
    folders are read as it takes to find enough rows; each try takes twice as many.
    """
    take = 1
    while days and take < len(days):
        newest = rows.where(F.col("day") >= F.lit(days[take - 1]))
        if newest.limit(int(limit)).count() == int(limit):
            rows = newest
            break
        take *= 2
    return _newest_first(rows).limit(int(limit))


def _oldest_first(df: DataFrame) -> DataFrame:
    return df.orderBy("timestamp", "msg_id", "pos")


def _now_ms(now) -> int:
    when = as_utc(now) if now is not None else dt.datetime.now(tz=UTC)
    return int(round(when.timestamp() * 1000))


def list_tables(catalog: DataFrame) -> DataFrame:
    """Every catalog table, empty ones included, by name."""
    return catalog.select("table_name", "column_type", "value_column").orderBy("table_name")


def lookup_name(table: str) -> str:
    """The catalog name a requested name stands for: lower case, other characters dropped."""
    return re.sub(r"[^a-z0-9_]", "", table.translate(str.maketrans(
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def resolve_table(catalog_names: set[str], table: str) -> str:
    """The catalog table a requested name looks up, or ``KeyError``."""
    wanted = lookup_name(table)
    if wanted not in catalog_names:
        raise KeyError(f"metric table {wanted!r} (requested as {table!r}) does not exist")
    return wanted


def recent_rows(readings: DataFrame, catalog_names: set[str], table: str, hours: int = DEFAULT_HOURS,
                limit: int = DEFAULT_LIMIT, now=None, days: list[dt.date] | None = None) -> DataFrame:
    """Newest rows of one metric table with timestamp >= now - hours."""
    _check_non_negative(hours=hours, limit=limit)
    name = resolve_table(catalog_names, table)
    lo = _now_ms(now) - int(hours * 3_600_000)
    rows = _time_window(readings.where(F.col("table_name") == name), lo, None)
    return (_newest_rows(rows, limit, days)
            .select("timestamp", F.col("node_id").alias("node_name"),
                    F.col("device_id").alias("device_name"),
                    "value_double", "value_long", "value_bool", "status", "msg_id", "pos"))


def recent_sensor_data(sensor: DataFrame, hours: int = DEFAULT_HOURS, limit: int = DEFAULT_LIMIT,
                       device_id: str | None = None, now=None, days: list[dt.date] | None = None) -> DataFrame:
    """Newest sensor_data rows within the look-back, optionally of one device."""
    _check_non_negative(hours=hours, limit=limit)
    lo = _now_ms(now) - int(hours * 3_600_000)
    rows = _time_window(sensor, lo, None)
    if device_id:
        rows = rows.where(F.col("device_id") == device_id)
    return (_newest_rows(rows, limit, days)
            .select("timestamp", "node_id", "device_id", "metric_name", "metric_value",
                    "msg_id", "pos"))


def sensor_timeseries(sensor: DataFrame, metric_name: str, node_id: str | None = None,
                      device_id: str | None = None, from_ms=None, to_ms=None, now=None) -> DataFrame:
    """One sensor metric over a range, oldest first, devices interleaved."""
    lo, hi = resolve_range(from_ms, to_ms, now)
    rows = _time_window(sensor.where(F.col("metric_name") == metric_name), lo, hi)
    if node_id:
        rows = rows.where(F.col("node_id") == node_id)
    if device_id:
        rows = rows.where(F.col("device_id") == device_id)
    return (_oldest_first(rows)
            .select(F.unix_millis("timestamp").alias("time_ms"), "timestamp", "node_id",
                    "device_id", "metric_value", "msg_id", "pos"))


def node_timeseries(node_data: DataFrame, metric_name: str, node_id: str | None = None,
                    from_ms=None, to_ms=None, now=None) -> DataFrame:
    """One node metric over a range, oldest first, rows with a value only."""
    points = _node_points(node_data, metric_name, node_id, from_ms, to_ms, now)
    # A sort reads its input twice, first to find ranges.  Dealt out before it, the points are
    # read from the shuffle the second time, and messages are decoded once.
    return _oldest_first(points.repartition("timestamp")).select(
        "time_ms", "timestamp", "node_id", "metric_value", "msg_id", "pos")


def _node_points(node_data: DataFrame, metric_name: str, node_id: str | None, from_ms, to_ms, now) -> DataFrame:
    """The rows of :func:`node_timeseries` in any order."""
    lo, hi = resolve_range(from_ms, to_ms, now)
    rows = _time_window(node_data.where((F.col("metric_name") == metric_name)
                                        & F.col("metric_value").isNotNull()), lo, hi)
    if node_id:
        rows = rows.where(F.col("node_id") == node_id)
    return rows.select(F.unix_millis("timestamp").alias("time_ms"), "timestamp", "node_id",
                       "metric_value", "msg_id", "pos")


def series_label(metric_name: str, node_id: str | None = None, device_id: str | None = None) -> str:
    """Dashboard label: ``m``, ``m (node)`` or ``m (node/device)``."""
    if node_id and device_id:
        return f"{metric_name} ({node_id}/{device_id})"
    if node_id:
        return f"{metric_name} ({node_id})"
    return metric_name


def pack_series(spark: SparkSession, series: DataFrame, target: str, value_col: str = "metric_value",
                order_cols=("time_ms", "msg_id", "pos")) -> DataFrame:
    """One row: ``target`` and the ordered (value, time_ms) pairs of ``series``.

    A whole series lands in one row, so this is meant for the bounded ranges
    a dashboard asks for.  An empty series still gives one row.
    """
    key = F.struct(*[F.col(c) for c in order_cols])
    packed = (series.select(F.struct(key.alias("k"), F.struct(
        F.col(value_col).cast("double").alias("value"),
        F.col("time_ms").cast("bigint").alias("time_ms")).alias("p")).alias("e"))
        .agg(F.sort_array(F.collect_list("e")).alias("es")))
    return packed.select(F.lit(target).alias("target"),
                         F.transform("es", lambda e: e["p"]).alias("datapoints"))


def series_datapoints(spark: SparkSession, sensor: DataFrame, metric_name: str,
                      node_id: str | None = None, device_id: str | None = None,
                      from_ms=None, to_ms=None, now=None) -> DataFrame:
    """Pack :func:`sensor_timeseries` into one labelled dashboard series."""
    rows = sensor_timeseries(sensor, metric_name, node_id, device_id, from_ms, to_ms, now)
    return pack_series(spark, rows, series_label(metric_name, node_id, device_id))


def node_series_datapoints(spark: SparkSession, node_data: DataFrame, metric_name: str,
                           node_id: str | None = None, from_ms=None, to_ms=None,
                           now=None) -> DataFrame:
    """Pack :func:`node_timeseries` into one labelled dashboard series."""
    rows = _node_points(node_data, metric_name, node_id, from_ms, to_ms, now)
    return pack_series(spark, rows, series_label(metric_name, node_id))


def latest_readings(sensor: DataFrame, node_id: str | None = None,
                    limit: int = DEFAULT_LIMIT, days: list[dt.date] | None = None) -> DataFrame:
    """The newest ``limit`` sensor_data rows overall, optionally of one node."""
    _check_non_negative(limit=limit)
    rows = sensor.where(F.col("node_id") == node_id) if node_id else sensor
    return (_newest_rows(rows, limit, days)
            .select(F.unix_millis("timestamp").alias("time_ms"), "node_id", "device_id",
                    "metric_name", "metric_value", "msg_id", "pos"))


def available_metrics(sensor: DataFrame, node_data: DataFrame) -> DataFrame:
    """Distinct metric names per source table, for dashboard pickers."""
    s = sensor.select(F.lit("sensor_data").alias("source"), "metric_name").distinct()
    n = node_data.select(F.lit("node_data").alias("source"), "metric_name").distinct()
    return s.unionByName(n).orderBy("source", "metric_name")


def available_nodes(sensor: DataFrame) -> DataFrame:
    """Distinct node ids with sensor_data, sorted."""
    return sensor.select("node_id").distinct().orderBy("node_id")


def available_devices(sensor: DataFrame, node_id: str | None = None) -> DataFrame:
    """Distinct non-empty device ids, optionally of one node, sorted."""
    rows = sensor.where(F.col("node_id") == node_id) if node_id else sensor
    return (rows.where(F.col("device_id").isNotNull() & (F.col("device_id") != ""))
            .select("device_id").distinct().orderBy("device_id"))


def alarm_counts(node_data: DataFrame, from_ms=None, to_ms=None, now=None) -> DataFrame:
    """Alarm rows of node_data per exact timestamp in the range, oldest first."""
    lo, hi = resolve_range(from_ms, to_ms, now)
    rows = _time_window(node_data.where(F.col("is_alarm")), lo, hi)
    return (rows.groupBy("timestamp").agg(F.count(F.lit(1)).alias("alarms"))
            .select("timestamp", F.unix_millis("timestamp").alias("time_ms"), "alarms")
            .orderBy("timestamp"))


def alarm_series(spark: SparkSession, node_data: DataFrame, from_ms=None, to_ms=None,
                 now=None) -> DataFrame:
    """Alarm counts as one dashboard series labelled ``Alarms``."""
    counts = alarm_counts(node_data, from_ms, to_ms, now)
    return pack_series(spark, counts, "Alarms", value_col="alarms", order_cols=("time_ms",))


__all__ = [
    "alarm_counts", "alarm_series", "available_devices", "available_metrics", "available_nodes",
    "latest_readings", "list_tables", "node_series_datapoints", "node_timeseries",
    "recent_rows", "recent_sensor_data", "resolve_table", "sensor_timeseries",
    "series_datapoints", "series_label",
]


def panel_datapoints(sensor: DataFrame, nodes: DataFrame, from_ms=None, to_ms=None, now=None) -> DataFrame:
    """Every datapoint of a whole dashboard in a range, both ends included.

    Sensor readings, node metrics with a value, and alarm counts, each with the
    ``target`` label of its series.
    """
    lo, hi = resolve_range(from_ms, to_ms, now)

    def label(*ids: str) -> Column:
        names = F.array_join(F.array_compact(F.array(*ids)), "/")
        return F.when(F.coalesce("node_id", F.lit("")) == "", F.col("metric_name")).otherwise(
            F.concat("metric_name", F.lit(" ("), names, F.lit(")")))

    nobody = F.lit(None).cast("string")
    time_ms = F.unix_millis("timestamp").alias("time_ms")
    readings = _time_window(sensor, lo, hi).select(
        F.lit("sensor_data").alias("source"), label("node_id", "device_id").alias("target"), "metric_name",
        "node_id", "device_id", time_ms, F.col("metric_value").alias("value"))
    metrics = _time_window(nodes.where("metric_value is not null"), lo, hi).select(
        F.lit("node_data").alias("source"), label("node_id").alias("target"), "metric_name",
        "node_id", nobody.alias("device_id"), time_ms, F.col("metric_value").alias("value"))
    alarms = _time_window(nodes.where("is_alarm"), lo, hi).groupBy("timestamp").count().select(
        F.lit("alarms").alias("source"), F.lit("Alarms").alias("target"), nobody.alias("metric_name"),
        nobody.alias("node_id"), nobody.alias("device_id"), time_ms, F.col("count").cast("double").alias("value"))
    return readings.unionByName(metrics).unionByName(alarms)


def sensor_rollup_hourly(sensor: DataFrame) -> DataFrame:
    """One row per sensor and UTC hour of payload time with its readings summed up."""
    hour = F.timestamp_micros(F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(3_600_000_000)))
    value = F.col("metric_value")
    return sensor.groupBy("metric_name", "node_id", "device_id", hour.alias("hour_start")).agg(
        F.count("*").alias("readings"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.avg(value).alias("avg_value"),
        F.max_by(value, F.struct("timestamp", "msg_id", "pos")).alias("last_value"))


def browse_store(catalog: DataFrame, readings: DataFrame, hours: int = DEFAULT_HOURS, limit: int = DEFAULT_LIMIT,
                 now=None) -> DataFrame:
    """Every metric table with its newest readings, numbered from 1.

    A table without readings in the look-back has one row with number 0.
    """
    _check_non_negative(hours=hours, limit=limit)
    newest = Window.partitionBy("table_name").orderBy(F.desc("timestamp"), F.desc("msg_id"), F.desc("pos"))
    rows = (_time_window(readings, _now_ms(now) - int(hours * 3_600_000), None)
            .withColumn("row_no", F.row_number().over(newest)).where(F.col("row_no") <= int(limit)))
    return catalog.select("table_name", "column_type").join(rows, "table_name", "left").select(
        "table_name", "column_type", F.coalesce("row_no", F.lit(0)).alias("row_no"), "timestamp",
        F.col("node_id").alias("node_name"), F.col("device_id").alias("device_name"),
        "value_double", "value_long", "value_bool", "status", "msg_id", "pos")
