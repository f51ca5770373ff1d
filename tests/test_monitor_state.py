"""Jobs that keep state: registries, alarm episodes, streams and wide tables."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from test_reruns_and_empty_tables import DAY, folder, message
from ventwatch import schemas
from ventwatch.plans import daily_monitor, jobs, tagged_store


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_a_birth_delivered_twice_declares_once(spark, folder):
    birth = message(1, "NBIRTH", "n", [("Inputs/t", "Float", 1.0)])
    assert jobs.birth_schemas(spark, folder([birth, birth])).count() == 1


def test_every_finding_reports_its_text_or_number(spark, folder):
    data = folder([
        message(1, "NBIRTH", "n", [("Node Control/Reboot", "Boolean", False), ("Properties/Hardware_rev", "String", "r2")]),
        message(2, "NDATA", "n", [("Inputs/Alarms", "UInt64", 2 ** 65), ("Inputs/Room_Temperature", "Float", -11.5),
                                  ("Inputs/CO2", "Int", 6000), ("Inputs/Alarms", "Float", -2.5)], 1),
        message(3, "DDATA", "n", [("temperature", "Float", 61.0)], 1, "d"), message(4, "NCMD", "n", [("shutdown", "Boolean", True)], 1),
        message(5, "NDEATH", "n", [], 2), message(6, "NDATA", "n", [], 3), (7, DAY, "other/topic", None)])
    topic = "spBv1.0/g/{}/n".format
    got = {(r.rule, r.msg_id, r.pos): (r.value_text, r.value_num) for r in
           jobs.audit_log_value_columns(spark, data).where("msg_id is not null").collect()}
    assert got == {
        ("birth", 1, None): (topic("NBIRTH"), None), ("birth_seq", 1, None): (None, 1.0),
        ("birth_control", 1, 0): ("false", None), ("hardware", 1, 1): ("r2", None),
        ("data", 2, None): (topic("NDATA"), None), ("alarm_code", 2, 0): (None, 2.0 ** 65), ("alarm_code", 2, 3): (None, -2.0),
        ("node_temperature", 2, 1): (None, -11.5), ("co2", 2, 2): (None, 6000.0),
        ("data", 3, None): (topic("DDATA") + "/d", None), ("device_temperature", 3, 0): (None, 61.0),
        ("command", 4, None): (topic("NCMD"), None), ("critical_command", 4, 0): ("true", None),
        ("death", 5, None): (topic("NDEATH"), None), ("unexpected_death", 5, None): (None, 2.0),
        ("data", 6, None): (topic("NDATA"), None), ("unregistered_data", 6, None): (topic("NDATA"), None),
        ("unknown", 7, None): ("other/topic", None)}


def test_an_arrival_at_midnight_adds_a_day_of_checks(spark, folder):
    midnight = (2, DAY + dt.timedelta(days=1), "x", None)
    data = folder([message(1, "NBIRTH", "n", []), midnight])
    first = dt.datetime(2025, 6, 2, 0, 1)
    assert rows_of(jobs.stale_node_check_range(spark, data)) == [(first, dt.datetime(2025, 6, 4), 2880)]
    assert jobs.registered_node_counts(spark, data).count() == 2880


def test_no_messages_give_no_rows(spark, folder):
    data = folder([])
    for job in (jobs.stale_node_check_range, jobs.stale_nodes, jobs.registered_node_counts, jobs.audit_log,
                jobs.audit_counts_daily, jobs.recent_sensor_data, jobs.daily_node_monitor, jobs.alarm_episodes):
        assert job(spark, data).count() == 0, job.__name__


def test_daily_runs_carry_the_registry(spark, sf001, tmp_path):
    out = str(tmp_path / "daily")
    days = jobs.daily_node_monitor(spark, sf001, out=out)
    last = days.agg(F.max("day")).first()[0]
    columns = ("node_id", "birth_ts", "birth_msg_id")
    assert rows_of(days.where(F.col("day") == last), *columns) == rows_of(jobs.registered_nodes(spark, sf001), *columns)
    assert days.where("carried").count() > 0

    def stored():
        return [rows_of(daily_monitor.findings(spark, out, name)) for name in ("unregistered_data", "node_deaths")]

    assert stored() == [rows_of(jobs.unregistered_data(spark, sf001)), rows_of(jobs.node_deaths(spark, sf001))]
    before = rows_of(days), stored()
    daily_monitor.run_day(spark, jobs.raw_messages(spark, sf001), dt.date(2025, 6, 4), out)
    assert (rows_of(daily_monitor.registries(spark, out)), stored()) == before


def test_alarm_episodes_match_a_sequential_pass(spark, sf001):
    readings = (jobs._metrics(spark, sf001, ("NDATA",), dedup=True)
                .where(F.col("metric_name").contains("Alarms") & F.col("value_kind").isin("int", "float"))
                .orderBy("recv_ts", "msg_id", "pos").select("node_id", "metric_name", "recv_ts", "msg_id", "pos", "value_double"))
    running, want = {}, []
    for r in readings.collect():
        series, code = (r.node_id, r.metric_name), int(r.value_double)
        if code:
            if series not in running:
                running[series] = [r.msg_id, r.pos, *series, r.recv_ts, None, 0, set()]
                want.append(running[series])
            running[series][6] += 1
            running[series][7].add(code)
        elif series in running:
            running.pop(series)[5] = r.recv_ts
    got = jobs.alarm_episodes(spark, sf001)
    assert rows_of(got) == sorted(((*w[:7], len(w[7])) for w in want), key=str) and len(want) > 10
    assert got.agg(F.sum("readings")).first()[0] == jobs.alarm_code_alerts(spark, sf001).count()


@pytest.fixture
def append(spark, tmp_path):
    def add(tags, *fields):
        rows = spark.createDataFrame([("t", DAY, tags, list(fields))], schemas.TAGGED_ROWS)
        return tagged_store.append(spark, rows, "t", str(tmp_path / "t"))
    return add


def test_a_name_used_as_tag_and_field_keeps_both(append):
    assert rows_of(append([("x", "tag")], ("x", 1.0, None)), "x", "x_field") == [("tag", 1.0)]
    assert rows_of(append([], ("x", 2.0, None)), "x", "x_field") == [("tag", 1.0), (None, 2.0)]


def test_a_table_whose_first_rows_are_refused_can_grow(spark, tmp_path):
    rows = spark.createDataFrame([("t", DAY, [], [("a", 1.0, None)])], schemas.TAGGED_ROWS)
    assert tagged_store.append(spark, rows.limit(0), "t", str(tmp_path / "t")).count() == 0
    assert rows_of(tagged_store.append(spark, rows, "t", str(tmp_path / "t")), "a") == [(1.0,)]


def test_backfill_keeps_rows_and_types(spark, sf001, tmp_path):
    path = str(tmp_path / "trades")
    whole = jobs.backfill_tagged_rows(spark, sf001, out=path)
    assert sorted(whole.columns) == sorted(["ts", "symbol", "side", "venue", "price", "amount", "note"])
    assert dict(whole.dtypes)["price"] == "double"
    offered = jobs.sources.read_tagged_rows(spark, f"{sf001}/tagged_rows.parquet").where("table_name = 'trades'").count()
    refused = tagged_store.read_rejects(spark, path)
    assert whole.count() + refused.count() == offered and refused.count() > 0
    newer = jobs.append_tagged_rows(spark, sf001).where("ts >= '2025-06-05'")
    assert rows_of(whole.where("ts >= '2025-06-05'"), *sorted(whole.columns)) == rows_of(newer, *sorted(whole.columns))
