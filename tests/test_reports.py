"""Dashboard panels and quality reports compared with the sequential model."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import naive_rows
from model import Model
from test_monitor_state import rows_of
from ventwatch.plans import jobs

EPOCH = dt.datetime(1970, 1, 1)
FROM, TO = (EPOCH + dt.timedelta(milliseconds=ms) for ms in (jobs.PANEL_FROM_MS, jobs.PANEL_TO_MS))


@pytest.fixture(scope="module")
def model(sf001):
    catalog = naive_rows(f"{sf001}/table_catalog.parquet", ["table_name", "column_type"])
    return Model(naive_rows(f"{sf001}/messages.parquet", ["msg_id", "recv_ts", "topic", "payload"]), catalog)


@pytest.fixture(scope="module")
def sensor(model):
    """Rows of sensor_data, newest first."""
    rows = []
    for (msg_id, pos), r in model.readings.items():
        if model.catalog[r["table_name"]] != "STRING":
            value = next(float(r[c]) for c in ("value_double", "value_long", "value_bool") if r[c] is not None)
            rows.append((r["timestamp"], r["node_id"], r["device_id"], r["table_name"], value, msg_id, pos))
    return sorted(rows, key=lambda r: (r[0], r[5], r[6]), reverse=True)


@pytest.fixture(scope="module")
def node_data(model):
    """Time, node, metric, value, msg_id and pos of node_data."""
    return [(x["payload_ts"], x["node_id"], x["metric_name"],
             x["value_double"] if x["value_double"] is not None else None if x["value_bool"] is None else float(x["value_bool"]),
             x["msg_id"], x["pos"]) for x in model.metrics if x["msg_type"] == "NDATA" and x["payload_ts"] is not None]


def millis(ts):
    return (ts - EPOCH) // dt.timedelta(milliseconds=1)


def test_recent_sensor_data(spark, sf001, sensor):
    now = jobs.reporting_period(spark, sf001)[1].replace(tzinfo=None)
    for hours, limit, device in ((24, 100, None), (12, 50, "vs1")):
        want = [r for r in sensor if r[0] >= now - dt.timedelta(hours=hours) and device in (None, r[2])][:limit]
        got = jobs.recent_sensor_data(spark, sf001, hours, limit, device).collect()
        assert [tuple(r) for r in got] == want and want


def test_node_series(spark, sf001, node_data):
    series = sorted((r for r in node_data if r[2] == jobs.PANEL_NODE_METRIC and r[3] is not None and FROM <= r[0] <= TO),
                    key=lambda r: (r[0], r[4], r[5]))
    got = jobs.node_timeseries(spark, sf001).collect()
    assert [tuple(r) for r in got] == [(millis(r[0]), r[0], r[1], *r[3:]) for r in series] and series
    packed = jobs.node_series_datapoints(spark, sf001).first()
    assert packed.target == jobs.PANEL_NODE_METRIC
    assert [tuple(p) for p in packed.datapoints] == [(r[3], millis(r[0])) for r in series]


def test_alarm_panels(spark, sf001, node_data):
    end = EPOCH + dt.timedelta(milliseconds=jobs.ALARM_TO_MS)
    want = sorted(Counter(r[0] for r in node_data if ("Alarms" in r[2] or "Emergency" in r[2]) and FROM <= r[0] <= end).items())
    assert [tuple(r) for r in jobs.alarm_counts(spark, sf001).collect()] == [(ts, millis(ts), n) for ts, n in want] and want
    packed = jobs.alarm_series(spark, sf001).first()
    assert (packed.target, [tuple(p) for p in packed.datapoints]) == ("Alarms", [(float(n), millis(ts)) for ts, n in want])


def test_available_metrics(spark, sf001, sensor, node_data):
    want = {("sensor_data", r[3]) for r in sensor} | {("node_data", r[2]) for r in node_data}
    assert {tuple(r) for r in jobs.available_metrics(spark, sf001).collect()} == want


def test_declarations_that_collide_or_conflict(spark, sf001, model):
    names, types = defaultdict(lambda: defaultdict(list)), defaultdict(list)
    for d in model.declarations():
        names[d["table_name"]][d["metric_name"]].append(d["recv_ts"])
        if d["column_type"] != model.catalog[d["table_name"]]:
            types[d["table_name"], d["column_type"], model.catalog[d["table_name"]]].append(d["msg_id"])
    collisions = [(table, name, len(times), min(times)) for table, by_name in names.items() if len(by_name) > 1
                  for name, times in by_name.items()]
    assert rows_of(jobs.metric_name_collisions(spark, sf001)) == sorted(collisions, key=str) and collisions
    conflicts = [(*key, len(ids), min(ids)) for key, ids in types.items()]
    assert rows_of(jobs.catalog_type_conflicts(spark, sf001)) == sorted(conflicts, key=str) and conflicts


def test_reject_counts(spark, sf001, model):
    by_id = {m["msg_id"]: m for m in model.msgs}
    refused = [(i, "message") for i, ok in model.accepted.items() if not ok] + [(i, "metric") for i, _ in model.metric_rejects]
    want = Counter((by_id[i]["recv_ts"].date(), by_id[i]["msg_type"], kind) for i, kind in refused)
    assert rows_of(jobs.reject_reason_counts(spark, sf001)) == sorted(((*k, n) for k, n in want.items()), key=str) and want


def test_estimates_are_close(spark, sf001, model, sensor):
    devices, nodes = defaultdict(set), defaultdict(set)
    for r in sensor:
        devices[r[0].date(), r[1]] |= {r[2]} - {""}
    for m in model.msgs:
        if m["node_id"]:
            nodes[m["recv_ts"].replace(minute=0, second=0, microsecond=0)].add(m["node_id"])
    for got, want in ((jobs.approx_distinct_devices_daily(spark, sf001).collect(), {k: len(v) for k, v in devices.items()}),
                      (jobs.approx_active_nodes_hourly(spark, sf001).drop("messages").collect(), {(k,): len(v) for k, v in nodes.items()})):
        assert {tuple(r)[:-1] for r in got} == set(want)
        assert all(abs(r[-1] - want[tuple(r)[:-1]]) <= 0.05 * want[tuple(r)[:-1]] for r in got)


def test_node_health(spark, sf001, model):
    _, unregistered, deaths = model.lifecycle()
    rules = model.rule_keys()
    node_of = {m["msg_id"]: m["node_id"] for m in model.msgs}
    alerts = Counter(node_of[i] for name in ("node_temperature_alerts", "co2_alerts", "alarm_code_alerts",
                                             "device_temperature_alerts") for i, _ in rules[name])
    short = Counter(node for node, _, minutes in deaths.values() if minutes < 5)
    strangers, failures = (Counter(node_of[i] for i in ids) for ids in (unregistered, rules["parse_failures"]))
    seen = defaultdict(list)
    for m in model.msgs:
        if m["node_id"]:
            seen[m["node_id"]].append((m["recv_ts"], m["msg_type"]))
    want = []
    for node, messages in seen.items():
        kinds = Counter(kind for _, kind in messages)
        want.append((node, len(messages), kinds["NBIRTH"], kinds["NDEATH"], short[node], strangers[node], failures[node],
                     alerts[node], messages[0][0], messages[-1][0]))
    assert rows_of(jobs.node_health_summary(spark, sf001)) == sorted(want, key=str)


def test_audit_counts_add_up(spark, sf001):
    log = jobs.audit_log(spark, sf001).withColumn("day", F.to_date("ts"))
    want, nodes = Counter(), defaultdict(set)
    for r in log.select("day", "channel", "level", "rule", "node_id").collect():
        want[tuple(r)[:4]] += 1
        nodes[tuple(r)[:4]] |= {r.node_id} - {None}
    assert rows_of(jobs.audit_counts_daily(spark, sf001)) == sorted(((*k, n, len(nodes[k])) for k, n in want.items()), key=str)
