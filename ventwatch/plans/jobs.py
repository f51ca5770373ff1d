"""Ready-to-run reports over a folder of landed tables.

Each function takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame.  ``data_dir`` holds one Parquet table per name:
``messages``, ``table_catalog``, ``subscriptions``, ``register_polls``,
``register_map`` and ``tagged_rows``.

Time anchors default to the reporting period of the data, the whole UTC days
of arrival: ``now`` is the midnight after the latest arrival, and minute
checks run from the first whole minute after the period start to ``now``.  Jobs that write tables put them in
a fresh folder below the session's checkpoint root unless ``out`` is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventwatch import schemas, sources
from ventwatch.functions.timecols import as_utc, ts_literal, utc_day
from ventwatch.operators import (audit, dashboard, devices, episodes, ingest, lifecycle, quality, registers, rules,
                                 subscriptions, tagged)
from ventwatch.operators.common import bounded_broadcast
from ventwatch.plans import daily_monitor, ingest_job, store_changes, tagged_store
from ventwatch.plans.ingest_job import IngestFrames
from ventwatch.session import exists, partition_values, stage, work_path

# Default dashboard panels.
PANEL_TABLE = "Room_Temperature"
PANEL_SENSOR_METRIC = "room_temperature"
PANEL_NODE = "edge-gw-01"
PANEL_NODE_METRIC = "Inputs/CO2_ppm"
PANEL_FROM_MS = 1748908800000
PANEL_TO_MS = 1748952000000
ALARM_TO_MS = 1748995200000
PANEL_METRIC_TABLE = "operating_mode"
REINGEST_FROM_DAY = "2025-06-04"
REINGEST_TO_DAY = "2025-06-05"
TAGGED_TABLE = "trades"
BACKFILL_BEFORE = "2025-06-05"


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_messages_raw(spark, _path(data_dir, "messages"))


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_table_catalog(spark, _path(data_dir, "table_catalog"))


def reporting_period(spark: SparkSession, data_dir: str) -> tuple[dt.datetime, dt.datetime]:
    """Start of the first arrival's UTC day and end of the last one's; no time at all without messages."""
    first, last = lifecycle.checks_of(raw_messages(spark, data_dir))
    return first - dt.timedelta(minutes=1), last


def _now(spark, data_dir, now, *bounds):
    """The time to look back from; a range with both ends needs none."""
    if bounds and None not in bounds:
        return None
    return as_utc(now) if now is not None else reporting_period(spark, data_dir)[1]


def _checks(spark, data_dir, start, end):
    if start is None or end is None:
        p_start, p_end = reporting_period(spark, data_dir)
        start = start or (p_start + dt.timedelta(minutes=1))
        end = end or p_end
    return start, end


def _ingest(spark, data_dir) -> IngestFrames:
    """The store path over NBIRTH and DDATA, the only types readings depend on."""
    return IngestFrames.build(spark, raw_messages(spark, data_dir), table_catalog(spark, data_dir),
                              types=ingest.STORE_TYPES)


def _metrics(spark, data_dir, types, dedup: bool = False) -> DataFrame:
    """Exploded metrics; rules drop repeats on their small outputs instead."""
    routed = ingest.routed_messages(raw_messages(spark, data_dir), types=types, dedup=dedup)
    return ingest.decode_metrics(routed)


def _routed(spark, data_dir, types=None, dedup=False) -> DataFrame:
    return ingest.routed_messages(raw_messages(spark, data_dir), types=types, dedup=dedup)


def _catalog_names(catalog: DataFrame, table: str) -> set[str]:
    """The catalog's names that a requested table could mean: itself, or none."""
    wanted = dashboard.lookup_name(table)
    found = catalog.where(F.col("table_name").isin(wanted, table)).select("table_name").distinct()
    return {r["table_name"] for r in found.collect()}


def _read_back(spark: SparkSession, path: str, written: DataFrame) -> DataFrame:
    """A table as just written; the schema is given, so an empty one reads as well."""
    return spark.read.schema(written.schema).parquet(path)


# ------------------------------------------------------------------ sources

def read_messages(spark, data_dir):
    """Distinct landed messages with the fixed schema."""
    return sources.read_messages(spark, _path(data_dir, "messages"))


def filter_subscriptions(spark, data_dir):
    """Messages matching the subscription topic filters, one row per match."""
    subs = sources.read_subscriptions(spark, _path(data_dir, "subscriptions"))
    return subscriptions.filter_subscriptions(read_messages(spark, data_dir), subs)


def route_messages(spark, data_dir):
    return (ingest.route_messages(read_messages(spark, data_dir))
            .select("msg_id", "recv_ts", "topic", "group_id", "msg_type", "node_id", "device_id"))


def decode_payloads(spark, data_dir):
    d = ingest.decode_payloads(ingest.route_messages(read_messages(spark, data_dir)))
    return d.select("msg_id", "msg_type", "node_id", "parse_ok", "payload_ts", "seq", "n_metrics")


def validate_payloads(spark, data_dir):
    routed = _routed(spark, data_dir, types=ingest.STORE_TYPES, dedup=True)
    v = ingest.validate_payloads(ingest.decode_payloads(routed))
    return v.select("msg_id", "msg_type", "node_id", "device_id", "accepted", "reason")


def explode_metrics(spark, data_dir):
    m = _metrics(spark, data_dir, None, dedup=True)
    return m.select("msg_id", "pos", "recv_ts", "msg_type", "group_id", "node_id", "device_id",
                    "payload_ts", "metric_name", "data_type", "value_kind", "value_text",
                    "value_double")


def resolve_metric_schema(spark, data_dir):
    m = ingest.resolve_metric_schema(_metrics(spark, data_dir, None, dedup=True))
    return m.select("msg_id", "pos", "metric_name", "table_name", "column_type", "value_column")


# ------------------------------------------------------------------- ingest

def birth_schemas(spark, data_dir):
    births = _routed(spark, data_dir, types=("NBIRTH",), dedup=True)
    decoded = ingest.annotate_validation(ingest.decode_payloads(births).drop("payload"))
    return ingest.birth_schemas(IngestFrames(spark, decoded, None).resolved)


def metric_catalog(spark, data_dir):
    return _ingest(spark, data_dir).catalog


def device_readings(spark, data_dir):
    return _ingest(spark, data_dir).readings()


def ingest_rejects(spark, data_dir):
    return _ingest(spark, data_dir).rejects()


def ingest_receipts(spark, data_dir):
    return _ingest(spark, data_dir).receipts()


def node_readings(spark, data_dir, out: str | None = None):
    """node_data, written partitioned by day and read back."""
    nd = _node_data(spark, data_dir)
    path = out or work_path(spark, "node_data")
    ingest_job.write_by_day(nd, path)
    return _read_back(spark, path, nd).select("timestamp", "day", "node_id", "metric_name",
                                              "metric_value", "is_alarm", "msg_id", "pos")


def sensor_data(spark, data_dir, out: str | None = None):
    """sensor_data, written partitioned by day and read back."""
    sd = _ingest(spark, data_dir).sensor_data()
    path = out or work_path(spark, "sensor_data")
    ingest_job.write_by_day(sd, path)
    return _read_back(spark, path, sd).select("timestamp", "day", "node_id", "device_id",
                                              "metric_name", "metric_value", "msg_id", "pos")


def metric_table(spark, data_dir, table_name: str = PANEL_METRIC_TABLE, store: str | None = None):
    readings, names, _ = _table_readings(spark, data_dir, table_name, store)
    return ingest.metric_table(readings, names, table_name)


def ingest_messages(spark, data_dir, out: str | None = None):
    """Run the batch store path, write every table, return the stored readings."""
    path = out or work_path(spark, "store")
    paths = ingest_job.ingest_messages(spark, raw_messages(spark, data_dir),
                                       table_catalog(spark, data_dir), path)
    return ingest_job.read_readings(spark, paths["readings"]).select(*schemas.READING_COLUMNS)


def reingest_days(spark, data_dir, from_day: str = REINGEST_FROM_DAY, to_day: str = REINGEST_TO_DAY,
                  readings_path: str | None = None):
    """Rebuild the readings of a day range in a readings table (fresh one by default)."""
    path = readings_path or work_path(spark, "readings")
    rebuilt = ingest_job.reingest_days(spark, raw_messages(spark, data_dir),
                                       table_catalog(spark, data_dir), path, from_day, to_day)
    return rebuilt.select("table_name", "day", "timestamp", "node_id", "device_id", "metric_name",
                          "value_double", "value_long", "value_bool", "status", "msg_id", "pos")


def readings_partition_counts(spark, data_dir):
    return quality.readings_partition_counts(_ingest(spark, data_dir).readings())


def metric_name_collisions(spark, data_dir):
    return quality.metric_name_collisions(_ingest(spark, data_dir).declarations())


def catalog_type_conflicts(spark, data_dir):
    frames = _ingest(spark, data_dir)
    return quality.catalog_type_conflicts(frames.declarations(), bounded_broadcast(frames.catalog))


def reject_reason_counts(spark, data_dir):
    return quality.reject_reason_counts(_ingest(spark, data_dir).rejects())


def approx_distinct_devices_daily(spark, data_dir):
    return quality.approx_distinct_devices_daily(_ingest(spark, data_dir).sensor_data())


def approx_active_nodes_hourly(spark, data_dir):
    return quality.approx_active_nodes_hourly(_routed(spark, data_dir))


# ---------------------------------------------------------------- dashboard

# Each query takes the path of a store that ingest_messages wrote and prunes its
# day folders.  Without one it works on the raw messages and writes no table.

def _sensor(spark, data_dir, store: str | None = None) -> DataFrame:
    if store:
        return spark.read.schema(schemas.SENSOR_DATA).parquet(f"{store.rstrip('/')}/sensor_data")
    return _ingest(spark, data_dir).sensor_data()


def _node_data(spark, data_dir, store: str | None = None) -> DataFrame:
    if store:
        return spark.read.schema(schemas.NODE_DATA).parquet(f"{store.rstrip('/')}/node_data")
    routed = _routed(spark, data_dir, types=("NDATA",), dedup=True)
    return ingest.node_readings(ingest.decode_metrics(routed))


def _stored_days(spark, path: str | None) -> list[dt.date] | None:
    """Days of a stored table that is partitioned by day, newest first."""
    return [dt.date.fromisoformat(day) for day in reversed(partition_values(spark, path, "day"))] if path else None


def _sensor_days(spark, store: str | None) -> list[dt.date] | None:
    return _stored_days(spark, store and f"{store.rstrip('/')}/sensor_data")


def _catalog(spark, data_dir, store: str | None = None) -> DataFrame:
    return ingest_job.read_catalog(spark, store) if store else _ingest(spark, data_dir).catalog


def list_tables(spark, data_dir, store: str | None = None):
    return dashboard.list_tables(_catalog(spark, data_dir, store))


def recent_rows(spark, data_dir, table: str = PANEL_TABLE, hours: int = 24, limit: int = 100, now=None,
                store: str | None = None):
    readings, names, days = _table_readings(spark, data_dir, table, store)
    return dashboard.recent_rows(readings, names, table, hours, limit, _now(spark, data_dir, now), days)


def _table_readings(spark, data_dir, table: str, store: str | None):
    """Readings, the catalog's names that ``table`` could mean, and the table's stored days."""
    if not store:
        frames = _ingest(spark, data_dir)
        return frames.readings(), _catalog_names(frames.catalog, table), None
    names = _catalog_names(ingest_job.read_catalog(spark, store), table)
    folders = [f"{store.rstrip('/')}/{part}/table_name={dashboard.lookup_name(table)}" for part in ("readings", "unit_readings")]
    days = {day for folder in folders if exists(spark, folder) for day in _stored_days(spark, folder)}
    days = sorted(days, reverse=True) or None
    return store_changes.stored_readings(spark, store), names, days


def browse_store(spark, store: str, hours: int = 24, limit: int = 100, now=None):
    """Every metric table of a store with its newest readings, from its catalog and readings alone."""
    return dashboard.browse_store(ingest_job.read_catalog(spark, store),
                                  store_changes.stored_readings(spark, store), hours, limit, now)


def recent_sensor_data(spark, data_dir, hours: int = 24, limit: int = 100, device_id=None, now=None,
                       store: str | None = None):
    return dashboard.recent_sensor_data(_sensor(spark, data_dir, store), hours, limit, device_id,
                                        _now(spark, data_dir, now), _sensor_days(spark, store))


def sensor_timeseries(spark, data_dir, metric_name: str = PANEL_SENSOR_METRIC, node_id=PANEL_NODE,
                      device_id=None, from_ms=PANEL_FROM_MS, to_ms=PANEL_TO_MS, now=None,
                      store: str | None = None):
    return dashboard.sensor_timeseries(_sensor(spark, data_dir, store), metric_name, node_id, device_id,
                                       from_ms, to_ms, _now(spark, data_dir, now, from_ms, to_ms))


def node_timeseries(spark, data_dir, metric_name: str = PANEL_NODE_METRIC, node_id=None,
                    from_ms=PANEL_FROM_MS, to_ms=PANEL_TO_MS, now=None,
                    store: str | None = None):
    return dashboard.node_timeseries(_node_data(spark, data_dir, store), metric_name, node_id, from_ms,
                                     to_ms, _now(spark, data_dir, now, from_ms, to_ms))


def series_datapoints(spark, data_dir, metric_name: str = PANEL_SENSOR_METRIC, node_id=PANEL_NODE,
                      device_id=None, from_ms=PANEL_FROM_MS, to_ms=PANEL_TO_MS, now=None,
                      store: str | None = None):
    return dashboard.series_datapoints(spark, _sensor(spark, data_dir, store), metric_name, node_id,
                                       device_id, from_ms, to_ms, _now(spark, data_dir, now, from_ms, to_ms))


def node_series_datapoints(spark, data_dir, metric_name: str = PANEL_NODE_METRIC, node_id=None,
                           from_ms=PANEL_FROM_MS, to_ms=PANEL_TO_MS, now=None,
                           store: str | None = None):
    return dashboard.node_series_datapoints(spark, _node_data(spark, data_dir, store), metric_name, node_id,
                                            from_ms, to_ms, _now(spark, data_dir, now, from_ms, to_ms))


def latest_readings(spark, data_dir, node_id=None, limit: int = 100, store: str | None = None):
    return dashboard.latest_readings(_sensor(spark, data_dir, store), node_id, limit, _sensor_days(spark, store))


def available_metrics(spark, data_dir, store: str | None = None):
    return dashboard.available_metrics(_sensor(spark, data_dir, store), _node_data(spark, data_dir, store))


def available_nodes(spark, data_dir, store: str | None = None):
    return dashboard.available_nodes(_sensor(spark, data_dir, store))


def available_devices(spark, data_dir, node_id=None, store: str | None = None):
    return dashboard.available_devices(_sensor(spark, data_dir, store), node_id)


def alarm_counts(spark, data_dir, from_ms=PANEL_FROM_MS, to_ms=ALARM_TO_MS, now=None,
                 store: str | None = None):
    return dashboard.alarm_counts(_node_data(spark, data_dir, store), from_ms, to_ms, _now(spark, data_dir, now, from_ms, to_ms))


def alarm_series(spark, data_dir, from_ms=PANEL_FROM_MS, to_ms=ALARM_TO_MS, now=None,
                 store: str | None = None):
    return dashboard.alarm_series(spark, _node_data(spark, data_dir, store), from_ms, to_ms,
                                  _now(spark, data_dir, now, from_ms, to_ms))


def panel_datapoints(spark, store: str, from_ms=None, to_ms=None, now=None):
    """A whole dashboard from the sensor_data and node_data of a store, and nothing else."""
    return dashboard.panel_datapoints(_sensor(spark, "", store), _node_data(spark, "", store), from_ms, to_ms, now)


def sensor_rollup_hourly(spark, data_dir, store: str | None = None, out: str | None = None):
    """Hourly summary of every sensor, written partitioned by day and read back."""
    rollup = dashboard.sensor_rollup_hourly(_sensor(spark, data_dir, store))
    rollup = rollup.withColumn("day", utc_day(F.col("hour_start")))
    path = out or work_path(spark, "sensor_rollup")
    ingest_job.write_by_day(rollup, path, ts_col="hour_start")
    return _read_back(spark, path, rollup).drop("day")


# ------------------------------------------------------------------ monitor

def birth_control_metrics(spark, data_dir):
    return rules.birth_control_metrics(_metrics(spark, data_dir, ("NBIRTH",)))


def hardware_inventory(spark, data_dir):
    return rules.hardware_inventory(_metrics(spark, data_dir, ("NBIRTH",)))


def node_temperature_alerts(spark, data_dir, low: float = -10.0, high: float = 60.0):
    return rules.node_temperature_alerts(_metrics(spark, data_dir, ("NDATA",)), low, high)


def co2_alerts(spark, data_dir, limit: float = 5000.0):
    return rules.co2_alerts(_metrics(spark, data_dir, ("NDATA",)), limit)


def alarm_code_alerts(spark, data_dir):
    return rules.alarm_code_alerts(_metrics(spark, data_dir, ("NDATA",)))


def alarm_code_alerts_wide(spark, data_dir):
    """Alarm codes with all their digits, from both message tables."""
    found = []
    for source in ("messages", "wide_alarm_messages"):
        routed = ingest.routed_messages(sources.read_messages_raw(spark, _path(data_dir, source)), types=("NDATA",))
        metrics = ingest.explode_metrics(ingest.decode_payloads(routed), extra=["payload"])
        found.append(rules.exact_alarm_codes(metrics).select(F.lit(source).alias("source"), "*"))
    return found[0].unionByName(found[1])


def device_temperature_alerts(spark, data_dir, low: float = -10.0, high: float = 60.0):
    return rules.device_temperature_alerts(_metrics(spark, data_dir, ("DDATA",)), low, high)


def command_audit(spark, data_dir):
    return rules.command_audit(_routed(spark, data_dir, types=rules.COMMAND_TYPES))


def critical_commands(spark, data_dir):
    return rules.critical_commands(_metrics(spark, data_dir, ("NCMD",)))


def parse_failures(spark, data_dir):
    routed = _routed(spark, data_dir, types=rules.PARSED_TYPES)
    return rules.parse_failures(ingest.decode_payloads(routed))


def message_audit(spark, data_dir):
    return rules.message_audit(_routed(spark, data_dir)).drop("topic")


def _sessions(spark, data_dir):
    return stage(lifecycle.node_sessions(_routed(spark, data_dir, types=lifecycle.LIFECYCLE_TYPES)),
                 spark, "sessions")


def node_sessions(spark, data_dir):
    return _sessions(spark, data_dir)


def registered_nodes(spark, data_dir):
    return lifecycle.registered_nodes(_sessions(spark, data_dir))


def node_uptime_daily(spark, data_dir):
    """Registered time, births and deaths of every node on every day since its first birth."""
    last = raw_messages(spark, data_dir).agg(F.max("recv_ts")).select(F.unix_micros("max(recv_ts)")).first()[0]
    return lifecycle.node_uptime_daily(_sessions(spark, data_dir), last or 0)


def device_outages(spark, data_dir, max_silence_minutes: int = 60):
    """When single devices stopped sending data and when they came back."""
    last = raw_messages(spark, data_dir).agg(F.max("recv_ts").alias("t")).select(F.unix_micros("t")).first()[0]
    return devices.device_outages(_routed(spark, data_dir, types=("DDATA",)), last or 0, max_silence_minutes)


def undeclared_metrics(spark, data_dir):
    """Metrics that devices send although their node did not announce them."""
    routed = _routed(spark, data_dir, types=("NBIRTH", "DDATA"), dedup=True)
    return devices.undeclared_metrics(stage(ingest.decode_payloads(routed).drop("payload"), spark, "decoded"))


def unregistered_data(spark, data_dir):
    return lifecycle.unregistered_data(_routed(spark, data_dir, types=("NDATA",)),
                                       _sessions(spark, data_dir))


def node_deaths(spark, data_dir, min_uptime_minutes: int = 5):
    return lifecycle.node_deaths(_sessions(spark, data_dir), min_uptime_minutes)


def stale_nodes(spark, data_dir, start=None, end=None, max_age_minutes: int = 60):
    start, end = _checks(spark, data_dir, start, end)
    return lifecycle.stale_nodes(_sessions(spark, data_dir), start, end, max_age_minutes)


def stale_node_check_range(spark, data_dir):
    """The minute checks that stale_nodes and registered_node_counts cover by default."""
    return lifecycle.check_range(raw_messages(spark, data_dir))


def daily_node_monitor(spark, data_dir, out: str | None = None):
    """Run the node monitor day by day on a stored registry; return the registry after each day."""
    return daily_monitor.run_days(spark, raw_messages(spark, data_dir), out or work_path(spark, "daily_monitor"))


def alarm_episodes(spark, data_dir):
    """When each node's alarms began and cleared."""
    return episodes.alarm_episodes(_metrics(spark, data_dir, ("NDATA",), dedup=True))


def registered_node_counts(spark, data_dir, start=None, end=None):
    start, end = _checks(spark, data_dir, start, end)
    return lifecycle.registered_node_counts(spark, _sessions(spark, data_dir), start, end)


def command_rate_alerts(spark, data_dir, limit: int = 10):
    return lifecycle.command_rate_alerts(_routed(spark, data_dir, types=rules.COMMAND_TYPES), limit)


def data_rate_alerts(spark, data_dir, limit: int = 1000):
    return lifecycle.data_rate_alerts(_routed(spark, data_dir, types=("NDATA", "DDATA")), limit)


def _monitor(spark, data_dir) -> audit.MonitorFrames:
    return audit.MonitorFrames.build(spark, raw_messages(spark, data_dir))


def audit_log(spark, data_dir, min_level: str = "info", start=None, end=None, out: str | None = None):
    """All findings, written partitioned by channel and day, read back."""
    start, end = _checks(spark, data_dir, start, end)
    log = audit.audit_log(_monitor(spark, data_dir), start, end, min_level)
    path = out or work_path(spark, "audit")
    audit.write_audit(log, path)
    return _read_back(spark, path, log.withColumn("day", utc_day(F.col("ts")))).select(
        *schemas.AUDIT_COLUMNS)


def audit_log_value_columns(spark, data_dir, out: str | None = None):
    """What each audit finding reports: a text or a number."""
    return audit_log(spark, data_dir, out=out).select("ts", "rule", "msg_id", "pos", "node_id", "value_text", "value_num")


def audit_counts_daily(spark, data_dir, start=None, end=None):
    start, end = _checks(spark, data_dir, start, end)
    return audit.audit_counts_daily(audit.audit_log(_monitor(spark, data_dir), start, end))


def node_health_summary(spark, data_dir):
    return audit.node_health_summary(_monitor(spark, data_dir))


# ---------------------------------------------------------------- registers

def _decoded_polls(spark, data_dir):
    polls = sources.read_register_polls(spark, _path(data_dir, "register_polls"))
    rmap = sources.read_register_map(spark, _path(data_dir, "register_map"))
    return registers.decode_registers(polls, rmap)


def decode_registers(spark, data_dir):
    return _decoded_polls(spark, data_dir)


def unit_status(spark, data_dir, out: str | None = None):
    """Unit status per poll cycle, written partitioned by day and read back."""
    status = registers.unit_status(_decoded_polls(spark, data_dir)).withColumn("day", utc_day(F.col("cycle_ts")))
    path = out or work_path(spark, "unit_status")
    ingest_job.write_by_day(status, path, ts_col="cycle_ts")
    return _read_back(spark, path, status).drop("day")


def register_error_counts(spark, data_dir):
    return registers.register_error_counts(_decoded_polls(spark, data_dir))


def store_unit_polls(spark, data_dir, store: str):
    """Add the units' register readings to a store; return them as stored."""
    return store_changes.store_unit_polls(spark, store, _decoded_polls(spark, data_dir))


def retype_metric_tables(spark, data_dir, store: str, corrections: dict[str, str]):
    """Give tables of a store other column types; return the readings these tables hold now."""
    return store_changes.retype_metric_tables(spark, store, raw_messages(spark, data_dir), corrections)


# ------------------------------------------------------------------- tagged

def _tagged(spark, data_dir):
    rows = sources.read_tagged_rows(spark, _path(data_dir, "tagged_rows"))
    stats = stage(tagged.column_stats(rows), spark, "tagged_columns")
    return rows, stats


def tagged_table_columns(spark, data_dir):
    rows, stats = _tagged(spark, data_dir)
    return stats.drop("first_pos")


def tagged_row_rejects(spark, data_dir):
    rows, stats = _tagged(spark, data_dir)
    checked = tagged.check_rows(rows, bounded_broadcast(tagged.field_type_maps(stats)))
    return tagged.tagged_row_rejects(checked)


def append_tagged_rows(spark, data_dir, table: str = TAGGED_TABLE, out: str | None = None):
    """Append the kept rows of ``table`` to a wide store table and return the whole table.

    A table that exists keeps its columns and their types; new columns are added.
    """
    rows = sources.read_tagged_rows(spark, _path(data_dir, "tagged_rows"))
    return tagged_store.append(spark, rows, table, out or work_path(spark, f"store_{table}"))


def backfill_tagged_rows(spark, data_dir, table: str = TAGGED_TABLE, split=BACKFILL_BEFORE, out: str | None = None):
    """Create a store table from the rows since ``split``, then append the older ones to it."""
    rows = sources.read_tagged_rows(spark, _path(data_dir, "tagged_rows"))
    path, newer = out or work_path(spark, f"store_{table}"), F.col("ts") >= ts_literal(split)
    tagged_store.append(spark, rows.where(newer), table, path)
    return tagged_store.append(spark, rows.where(~newer), table, path)
