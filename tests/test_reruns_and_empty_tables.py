"""Jobs that meet existing, changed or missing data: reruns, late types, empty tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ventwatch import schemas, sources
from ventwatch.plans import jobs

DAY = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
SECONDS = int(DAY.timestamp())


def message(msg_id, kind, node, metrics, minute=0, device=""):
    """A made-up message: metrics are (name, type, value) triples."""
    payload = {"timestamp": SECONDS + 60 * minute, "seq": 1, "metrics": [
        {"name": name, "timestamp": SECONDS, "dataType": data_type, "value": value}
        for name, data_type, value in metrics]}
    topic = f"spBv1.0/g/{kind}/{node}" + (f"/{device}" if device else "")
    return msg_id, DAY + dt.timedelta(minutes=minute, seconds=1), topic, json.dumps(payload)


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows, name="data", mode="overwrite"):
        base = tmp_path / name
        spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.mode(mode).parquet(f"{base}/messages.parquet")
        spark.createDataFrame([], schemas.TABLE_CATALOG).write.mode("overwrite").parquet(f"{base}/table_catalog.parquet")
        return str(base)
    return write


@pytest.fixture(params=["static", "dynamic"])
def overwrite_mode(spark, request):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", request.param)
    yield
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_full_rewrites_leave_nothing_old(spark, folder, tmp_path, overwrite_mode):
    rows = [message(1, "NBIRTH", "n", [("Inputs/t", "Float", 1.0)]), message(2, "DDATA", "n", [("t", "Float", 2.0)], 1, "d"),
            message(3, "DDATA", "n", [("u", "Int", 3)], 2, "d"), message(4, "NCMD", "n", [("Node Control/Reboot", "Boolean", True)], 3)]
    data, audit, store = folder(rows), str(tmp_path / "audit"), str(tmp_path / "store")
    assert {r.level for r in jobs.audit_log(spark, data, out=audit).collect()} > {"info"}
    assert "info" not in {r.level for r in jobs.audit_log(spark, data, min_level="warning", out=audit).collect()}
    assert {r.table_name for r in jobs.ingest_messages(spark, data, out=store).collect()} == {"t", "u"}
    assert {r.table_name for r in jobs.ingest_messages(spark, folder(rows[:2]), out=store).collect()} == {"t"}
    panel = {(r.source, r.target, r.value) for r in jobs.panel_datapoints(
        spark, store, SECONDS * 1000, SECONDS * 1000 + 86_400_000).collect()}
    assert panel == {("sensor_data", "t (n/d)", 2.0)}


def test_reingest_drops_days_that_a_type_change_empties(spark, folder, tmp_path, overwrite_mode):
    first = [message(5, "DDATA", "n", [("t", "Float", 2.0)], 5, "d"), message(6, "DDATA", "n", [("u", "Int", 1)], 5, "d")]
    table = str(tmp_path / "readings")
    days = {"from_day": "2025-06-02", "to_day": "2025-06-02", "readings_path": table}
    assert {r.table_name for r in jobs.reingest_days(spark, folder(first), **days).collect()} == {"t", "u"}
    late = [message(1, "NBIRTH", "n", [("Inputs/t", "String", "x")])]
    again = jobs.reingest_days(spark, folder(first + late), **days)
    expected = {(r.table_name, r.msg_id) for r in jobs.device_readings(spark, folder(first + late)).collect()}
    assert {(r.table_name, r.msg_id) for r in again.collect()} == expected
    assert {(r.table_name, r.msg_id) for r in spark.read.schema(schemas.READINGS).parquet(table).collect()} == expected


def test_dashboards_on_empty_tables(spark, folder):
    data = folder([message(1, "NCMD", "n", [("x", "Boolean", True)])])
    for one_row in (jobs.alarm_series, jobs.series_datapoints, jobs.node_series_datapoints):
        assert one_row(spark, data).count() == 1
    for none in (jobs.recent_sensor_data, jobs.sensor_timeseries, jobs.node_timeseries, jobs.latest_readings,
                 jobs.available_metrics, jobs.available_nodes, jobs.alarm_counts, jobs.sensor_data, jobs.node_readings,
                 jobs.sensor_rollup_hourly, jobs.node_uptime_daily):
        assert none(spark, data).count() == 0, none.__name__


def test_one_file_with_another_schema_fails_the_read(spark, folder, tmp_path):
    data = folder([message(1, "NDATA", "n", [])])
    spark.range(1).selectExpr("id as msg_id", "id as surplus").write.mode("append").parquet(f"{data}/messages.parquet")
    with pytest.raises(sources.SchemaMismatch):
        jobs.read_messages(spark, data)


def test_tagged_appends_keep_a_table_readable(spark, tmp_path):
    def append(*fields):
        rows = [("t", DAY, [("symbol", "s")], list(fields))]
        spark.createDataFrame(rows, schemas.TAGGED_ROWS).write.mode("overwrite").parquet(f"{tmp_path}/tagged_rows.parquet")
        return jobs.append_tagged_rows(spark, str(tmp_path), "t", out=str(tmp_path / "t"))

    assert append(("price", 1.0, None)).columns == ["ts", "symbol", "price"]
    assert append(("price", None, "n/a")).count() == 1  # a text into a DOUBLE column drops the row
    grown = append(("price", 2.0, None), ("Price", None, "dear"), ("note", None, "new"))
    assert grown.columns == ["ts", "symbol", "price", "Price_2", "note"]
    again = append(("Price", None, "again"))
    assert again.columns == grown.columns
    assert sorted((r.price or 0, r.Price_2 or "") for r in again.collect()) == [(0, "again"), (1.0, ""), (2.0, "dear")]


def test_alarm_codes_beyond_64_bits_are_reported(spark, folder):
    data = folder([message(1, "NDATA", "n", [("Inputs/Alarms", "UInt64", value)
                                             for value in (18446744073709551615, 0, 0.5, -1, 2.9)])])
    assert [(r.pos, r.alarm_code) for r in jobs.alarm_code_alerts(spark, data).orderBy("pos").collect()] == [
        (0, None), (3, -1), (4, 2)]


def test_hourly_rollup_and_daily_uptime(spark, folder):
    data = folder([message(1, "NBIRTH", "n", [("Inputs/t", "Float", 1.0)], 23 * 60), message(2, "NDEATH", "n", [], 25 * 60 + 30),
                   *[message(10 + i, "DDATA", "n", [("t", "Float", float(i))], i * 20, "d") for i in range(4)]])
    rollup = jobs.sensor_rollup_hourly(spark, data).orderBy("hour_start").collect()
    assert [(r.readings, r.min_value, r.max_value, r.avg_value, r.last_value) for r in rollup] == [
        (3, 0.0, 2.0, 1.0, 2.0), (1, 3.0, 3.0, 3.0, 3.0)]
    uptime = jobs.node_uptime_daily(spark, data).orderBy("day").collect()
    assert [(r.births, r.deaths) for r in uptime] == [(1, 0), (0, 1)]
    assert [round(r.registered_seconds) for r in uptime] == [3599, 5401]
