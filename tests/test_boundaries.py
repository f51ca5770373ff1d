"""Boundary cases of every rule, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ventwatch import schemas
from ventwatch.functions import naming
from ventwatch.operators import (dashboard, ingest, lifecycle, quality, rules, subscriptions,
                                 tagged)
from ventwatch.plans import tagged_store
from ventwatch.plans.ingest_job import IngestFrames

T0 = dt.datetime(2025, 6, 2, 0, 0, 0)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def payload(metrics=None, timestamp=1748822400, seq=1, **extra):
    body = {"timestamp": timestamp, "seq": seq}
    if metrics is not None:
        body["metrics"] = metrics
    body.update(extra)
    return json.dumps(body)


def metric(name, value, data_type="Float", timestamp=1748822400):
    return {"name": name, "timestamp": timestamp, "dataType": data_type, "value": value}


def messages(spark, rows):
    return spark.createDataFrame(rows, schemas.MESSAGES)


def test_topic_routing(spark):
    rows = [(1, ts(0), "a/b/c", None), (2, ts(0), "a/b/c/", None),
            (3, ts(0), "spBv1.0/NBIRTH/NDATA/n", None), (4, ts(0), "spBv1.0/g/DDATA/n/d/x", None),
            (5, ts(0), "spBv1x0/g/NDATA/n/", None), (6, ts(0), "spBv1.0/g/STATE/n", None)]
    out = {r["msg_id"]: r for r in ingest.route_messages(messages(spark, rows)).collect()}
    assert (out[1]["group_id"], out[1]["node_id"], out[1]["device_id"], out[1]["msg_type"]) == ("", "", "", "UNKNOWN")
    assert (out[2]["node_id"], out[2]["msg_type"]) == ("", "UNKNOWN")
    assert out[3]["msg_type"] == "NBIRTH"
    assert (out[4]["group_id"], out[4]["node_id"], out[4]["device_id"]) == ("g", "n", "d")
    assert (out[5]["msg_type"], out[5]["node_id"], out[5]["device_id"]) == ("NDATA", "n", "")
    assert out[6]["msg_type"] == "UNKNOWN"


def test_subscription_wildcards(spark):
    subs = spark.createDataFrame([(1, "spBv1.0/+/NDATA/+"), (2, "spBv1.0/g/NDATA/n/+"),
                                  (3, "a/+/")], schemas.SUBSCRIPTIONS)
    rows = [(1, ts(0), "spBv1.0/g/NDATA/n", None), (2, ts(0), "spBv1.0/g/NDATA/n/d", None),
            (3, ts(0), "spBv1x0/g/NDATA/n", None), (4, ts(0), "a/x/", None),
            (5, ts(0), "a/x", None), (6, ts(0), "spBv1.0//NDATA/", None)]
    got = {(r["msg_id"], r["filter_id"])
           for r in subscriptions.filter_subscriptions(messages(spark, rows), subs).collect()}
    assert got == {(1, 1), (2, 2), (4, 3), (6, 1)}


def _decoded(spark, rows):
    return ingest.decode_payloads(ingest.route_messages(messages(spark, rows)))


def test_strict_json(spark):
    good = payload([metric("x", 1)])
    cases = {1: good, 2: good + " x", 3: good + "}", 4: "", 5: None, 6: good.replace('"', "'"),
             7: "[1]", 8: good[:-5], 9: "  " + good + "\n", 10: good + '{"a":1}',
             11: '{"a":"}"}', 12: '{"a":"\\"}"}'}
    rows = [(k, ts(0), "spBv1.0/g/NDATA/n", v) for k, v in cases.items()]
    ok = {r["msg_id"]: r["parse_ok"] for r in _decoded(spark, rows).collect()}
    assert ok == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False, 8: False,
                  9: True, 10: False, 11: True, 12: True}


def test_payload_fields(spark):
    rows = [(1, ts(0), "spBv1.0/g/NDATA/n", payload(None, timestamp=1748822400000)),
            (2, ts(0), "spBv1.0/g/NDATA/n", '{"seq": 3.5, "metrics": 7}'),
            (3, ts(0), "spBv1.0/g/NDATA/n", payload([metric("a", 1), metric("b", 2)]))]
    out = {r["msg_id"]: r for r in _decoded(spark, rows).collect()}
    assert out[1]["payload_ts"] is None and out[1]["seq"] == 1 and out[1]["n_metrics"] == 0
    assert out[2]["payload_ts"] is None and out[2]["seq"] is None and out[2]["n_metrics"] == 0
    assert out[3]["payload_ts"] == dt.datetime(2025, 6, 2) and out[3]["n_metrics"] == 2


def test_metrics_decoded_as_rows_equal_those_of_decoded_messages(spark):
    """Payloads made up for the test, some of them deliberately malformed."""
    ms = [metric(f"m{i}", v) for i, v in enumerate([True, 7, 25.5, "x", [1], None, 2 ** 64, {"a": 1}])]
    bodies = [payload(ms + [{"name": 5, "dataType": 3}, 4, None]), payload([]), payload(None), '{"metrics": 3}', "[]", None,
              payload(ms, timestamp="soon"), payload(ms) + " x"]
    routed = ingest.route_messages(messages(spark, [(i, ts(i), "g/s/NDATA/n", b) for i, b in enumerate(bodies)]))
    rows, expected = ingest.decode_metrics(routed), ingest.explode_metrics(ingest.decode_payloads(routed))
    assert rows.schema.simpleString() == expected.schema.simpleString()
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, expected.collect()))
    assert rows.count() == 11 + 8


def test_table_names_keep_only_ascii_letters(spark):
    names = spark.createDataFrame([("Inputs/Fan Speed",), ("x/\u212aelvin\u0130\u00c9",), ("A/B/c",), ("",)], "n string")
    got = [r[0] for r in names.select(naming.table_name(F.col("n"))).collect()]
    assert got == ["fan_speed", "_elvin__", "b_c", ""]


def test_distinct_devices_are_counted_exactly(spark):
    sensor = spark.range(3000).selectExpr("date'2025-06-02' as day", "'n' as node_id", "concat('d', id) as device_id")
    sensor = sensor.unionAll(sensor).unionAll(spark.sql("select date'2025-06-02', 'quiet', ''"))
    got = {r["node_id"]: r["devices"] for r in quality.approx_distinct_devices_daily(sensor).collect()}
    assert got == {"n": 3000, "quiet": 0}


def test_value_kinds_and_text(spark):
    values = [True, 7, 25.5, "x", [1], None, 18446744073709551615, {"a": 1}, 500.0]
    ms = [metric(f"m{i}", v) for i, v in enumerate(values)] + [{"name": 5, "dataType": 3}]
    rows = [(1, ts(0), "spBv1.0/g/NDATA/n", payload(ms))]
    got = {r["pos"]: r for r in ingest.explode_metrics(_decoded(spark, rows)).collect()}
    kinds = [got[i]["value_kind"] for i in range(len(ms))]
    assert kinds == ["bool", "int", "float", "string", "other", "null", "float", "other", "float", "null"]
    assert [got[i]["value_text"] for i in range(5)] == ["true", "7", "25.500000", "x", "unknown_type"]
    assert got[8]["value_text"] == "500.000000"
    assert got[9]["metric_name"] == "" and got[9]["data_type"] is None
    assert got[1]["value_double"] == 7.0 and got[3]["value_double"] is None


def test_table_names_and_types(spark):
    ms = [metric("a/b/c", 1), metric("Inputs/Rum Ø-1", 1), metric("bdSeq", 1, "UInt64"),
          metric("Inputs/KK", True, "Int32"), metric("e1", True, ""), metric("e2", 5, ""),
          metric("e3", 5.0, ""), metric("e4", "s", "")]
    rows = [(1, ts(0), "spBv1.0/g/DDATA/n/d", payload(ms))]
    res = ingest.resolve_metric_schema(ingest.explode_metrics(_decoded(spark, rows)))
    got = {r["pos"]: (r["table_name"], r["column_type"], r["value_column"]) for r in res.collect()}
    assert got[0] == ("b_c", "DOUBLE", "value")
    assert got[1] == ("rum___1", "DOUBLE", "value")
    assert got[2] == ("bdseq", "LONG", "value")
    assert got[3] == ("k_", "STRING", "status")
    assert [got[i][1] for i in (4, 5, 6, 7)] == ["BOOLEAN", "LONG", "DOUBLE", "STRING"]


def _frames(spark, rows, existing=None):
    cat = spark.createDataFrame(existing or [], schemas.TABLE_CATALOG)
    return IngestFrames.build(spark, messages(spark, rows), cat, staged=False)


def test_validation_rejects_whole_messages(spark):
    good = [metric("Inputs/T", 1.5)]
    rows = [(1, ts(0), "spBv1.0/g/DDATA/n/d", payload(good)),
            (2, ts(1), "spBv1.0/g/DDATA/n/d", '{"timestamp": 1748822400, "metrics": []}'),
            (3, ts(2), "spBv1.0/g/DDATA/n/d", payload([metric("Inputs/T", None)])),
            (4, ts(3), "spBv1.0/g/DDATA/n/d", payload([metric("Inputs/T", [1])])),
            (5, ts(4), "spBv1.0/g/DDATA/n/d", payload(good, timestamp=1748822400000)),
            (6, ts(5), "spBv1.0/g/DDATA/n", payload(good)),
            (7, ts(6), "spBv1.0/g/DDATA/n/d", payload([])),
            (8, ts(7), "spBv1.0/g/DDATA/n/d", payload([{"name": "Inputs/T", "dataType": "Float",
                                                          "value": 1.0}])),
            (9, ts(8), "spBv1.0/g/NBIRTH/n", payload([metric("Inputs/T", None)]))]
    f = _frames(spark, rows)
    acc = {r["msg_id"]: r["accepted"] for r in f.validated.collect()}
    assert acc == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: True, 8: False, 9: False}
    rej = {(r["msg_id"], r["pos"]) for r in f.rejects().collect()}
    assert rej == {(m, None) for m in (2, 3, 4, 5, 6, 8, 9)}
    rec = {r["msg_id"]: r["inserted_metrics"] for r in f.receipts().collect()}
    assert rec == {1: 1, 7: 0}


def test_catalog_first_declaration_and_fit(spark):
    rows = [(1, ts(0), "spBv1.0/g/NBIRTH/n", payload([metric("Inputs/Temp", 1.0),
                                                       metric("Other/x", "a", "String"),
                                                       metric("Inputs/", 1.0)])),
            (2, ts(1), "spBv1.0/g/DDATA/n/d", payload([metric("Inputs/Temp", "warm", "String"),
                                                        metric("Outputs/temp", 2.5),
                                                        metric("Inputs/Count", 3000000000, "Int"),
                                                        metric("Inputs/Count", 7, "Int"),
                                                        metric("Inputs/Big", 18446744073709551615, "UInt64"),
                                                        metric("Inputs/Small", 5, "UInt64"),
                                                        metric("Inputs/Flag", 1, "Boolean"),
                                                        metric("Inputs/", 4.0),
                                                        metric("fan_speed", 3, "Int")]))]
    f = _frames(spark, rows, [("fan_speed", "STRING", dt.datetime(2025, 5, 1))])
    cat = {r["table_name"]: (r["column_type"], r["source"]) for r in f.catalog.collect()}
    assert cat["temp"] == ("DOUBLE", "birth")
    assert cat["count"] == ("INT", "data") and cat["fan_speed"] == ("STRING", "existing")
    assert "" not in cat and "x" not in cat
    stored = {r["pos"]: r for r in f.readings().collect()}
    assert set(stored) == {1, 3, 5}
    assert stored[1]["value_double"] == 2.5 and stored[1]["metric_name"] == "Outputs/temp"
    assert stored[3]["value_long"] == 7 and stored[5]["value_long"] == 5
    rejected = {r["pos"] for r in f.rejects().collect() if r["pos"] is not None}
    assert rejected == {0, 2, 4, 6, 7, 8}
    rec = {r["msg_id"]: (r["tables_created"], r["inserted_metrics"], r["device_id"])
           for r in f.receipts().collect()}
    assert rec == {1: (2, None, None), 2: (None, 3, "d")}


def test_node_readings_alarm_flag(spark):
    rows = [(1, ts(0), "spBv1.0/g/NDATA/n", payload([metric("Inputs/Alarms", 0, "UInt64"),
                                                      metric("Inputs/Emergency_button", True, "Boolean"),
                                                      metric("Inputs/Note", "x", "String")])),
            (2, ts(1), "spBv1.0/g/NDATA/n", payload([metric("Inputs/Alarms", 1)], timestamp="x"))]
    nd = {r["pos"]: r for r in ingest.node_readings(ingest.explode_metrics(_decoded(spark, rows))).collect()}
    assert set(nd) == {0, 1, 2}
    assert nd[0]["is_alarm"] and nd[0]["metric_value"] == 0.0
    assert nd[1]["is_alarm"] and nd[1]["metric_value"] == 1.0
    assert not nd[2]["is_alarm"] and nd[2]["metric_value"] is None


def _rule_rows(spark, topic, ms):
    return ingest.explode_metrics(_decoded(spark, [(1, ts(0), topic, payload(ms))]))


def test_threshold_rules(spark):
    temps = [metric("Inputs/Supply_Temperature", v) for v in (-10.01, -10, 60, 60.01)]
    temps.append(metric("Inputs/Supply_Temperature", "99", "String"))
    temps.append(metric("Inputs/Room_temperature", 99))
    m = _rule_rows(spark, "spBv1.0/g/NDATA/n", temps)
    assert {r["pos"] for r in rules.node_temperature_alerts(m).collect()} == {0, 3}
    co2 = _rule_rows(spark, "spBv1.0/g/NDATA/n", [metric("Inputs/CO2_ppm", 5000), metric("Inputs/CO2_ppm", 5000.01)])
    assert {r["pos"] for r in rules.co2_alerts(co2).collect()} == {1}
    alarms = _rule_rows(spark, "spBv1.0/g/NDATA/n",
                        [metric("Inputs/Alarms", v) for v in (0.5, 1, -1, 0, True, "3")])
    assert {(r["pos"], r["alarm_code"]) for r in rules.alarm_code_alerts(alarms).collect()} == {(1, 1), (2, -1)}
    dev = _rule_rows(spark, "spBv1.0/g/DDATA/n/d", [metric("temperature", 61), metric("Outputs/temperature", 61),
                                                    metric("Temperature", 61), metric("temperature", 60)])
    assert {(r["pos"], r["device_id"]) for r in rules.device_temperature_alerts(dev).collect()} == {(0, "d")}


def test_command_rules(spark):
    ncmd = _rule_rows(spark, "spBv1.0/g/NCMD/n", [metric("Node Control/Reboot", False, "Boolean"),
                                                  metric("Node Control/Shutdown", True, "Boolean")])
    dcmd = _rule_rows(spark, "spBv1.0/g/DCMD/n/d", [metric("Node Control/Reboot", True, "Boolean")])
    assert {r["pos"] for r in rules.critical_commands(ncmd.unionByName(dcmd)).collect()} == {0}
    routed = ingest.route_messages(messages(spark, [(1, ts(0), "spBv1.0/g/DCMD/n/d", None),
                                                    (2, ts(0), "spBv1.0/g/NCMD/n", "{"),
                                                    (2, ts(0), "spBv1.0/g/NCMD/n", "{")]))
    got = {(r["msg_id"], r["node_id"], r["device_id"]) for r in rules.command_audit(routed).collect()}
    assert got == {(1, "n", "d"), (2, "n", "")}


def test_birth_rules_and_message_audit(spark):
    ms = [metric("Node Control/Rebirth", False, "Boolean"), metric("Node Control/Reboot", False, "Boolean"),
          metric("Node Control/Emergency_stop", False, "Boolean"), metric("Node Control/Maintenance_mode", False, "Boolean"),
          metric("Properties/Hardware", "ESP32-POE", "String")]
    rows = [(1, ts(0), "spBv1.0/g/NBIRTH/n", payload(ms)), (2, ts(1), "spBv1.0/g/NBIRTH/n", "{"),
            (3, ts(2), "spBv1.0/g/NDEATH/n", None), (4, ts(3), "spBv1.0/g/STATE/n", None)]
    m = ingest.explode_metrics(_decoded(spark, rows))
    assert {(r["pos"], r["value_text"]) for r in rules.birth_control_metrics(m).collect()} == \
        {(0, "false"), (1, "false"), (2, "false")}
    assert [r["hardware"] for r in rules.hardware_inventory(m).collect()] == ["ESP32-POE"]
    events = {(r["msg_id"], r["event"], r["channel"], r["level"], r["seq"])
              for r in rules.message_audit(ingest.route_messages(messages(spark, rows))).collect()}
    assert events == {(1, "birth", "sparkplug", "info", None), (1, "birth_seq", "sparkplug", "info", 1),
                      (2, "birth", "sparkplug", "info", None), (3, "death", "sparkplug", "warning", None),
                      (4, "unknown", "system", "warning", None)}


def _life(spark, rows, bucket_seconds=3600):
    routed = ingest.route_messages(messages(spark, rows))
    return routed, lifecycle.node_sessions(routed, bucket_seconds)


@pytest.mark.parametrize("bucket", [60, 3600])
def test_unregistered_data(spark, bucket):
    rows = [(1, ts(0), "spBv1.0/g/NDATA/a", None), (2, ts(10), "spBv1.0/g/NBIRTH/a", "{"),
            (3, ts(20), "spBv1.0/g/NDATA/a", None), (4, ts(30), "spBv1.0/g/NDEATH/a", None),
            (5, ts(40), "spBv1.0/g/NDATA/a", None), (6, ts(40), "spBv1.0/g/DDATA/a/d", None),
            (7, ts(7200), "spBv1.0/g/NBIRTH/a", None), (8, ts(9000), "spBv1.0/g/NDATA/a", None),
            (9, ts(7200), "spBv1.0/g/NDATA/a", None)]
    routed, sessions = _life(spark, rows, bucket)
    got = {r["msg_id"] for r in lifecycle.unregistered_data(routed, sessions, bucket).collect()}
    assert got == {1, 5}


@pytest.mark.parametrize("bucket", [60, 3600])
def test_node_deaths(spark, bucket):
    rows = [(1, ts(0), "spBv1.0/g/NBIRTH/a", None), (2, ts(299.999), "spBv1.0/g/NDEATH/a", None),
            (3, ts(300), "spBv1.0/g/NBIRTH/b", None), (4, ts(600), "spBv1.0/g/NDEATH/b", None),
            (5, ts(700), "spBv1.0/g/NDEATH/b", None),
            (6, ts(1000), "spBv1.0/g/NBIRTH/c", None), (7, ts(1540), "spBv1.0/g/NBIRTH/c", None),
            (8, ts(1600), "spBv1.0/g/NDEATH/c", None)]
    _, sessions = _life(spark, rows, bucket)
    got = {r["death_msg_id"]: (r["uptime_minutes"], r["unexpected"], r["birth_msg_id"])
           for r in lifecycle.node_deaths(sessions).collect()}
    assert got == {2: (4, True, 1), 4: (5, False, 3), 8: (1, True, 7)}
    ends = {r["birth_msg_id"]: r["end_reason"] for r in sessions.collect()}
    assert ends == {1: "death", 3: "death", 6: "rebirth", 7: "death"}


def test_stale_nodes_and_counts(spark):
    rows = [(1, T0 + dt.timedelta(minutes=0, seconds=1), "spBv1.0/g/NBIRTH/a", None),
            (2, T0 + dt.timedelta(seconds=59), "spBv1.0/g/NBIRTH/b", None),
            (3, T0 + dt.timedelta(minutes=70), "spBv1.0/g/NDEATH/b", None),
            (4, T0 + dt.timedelta(minutes=5), "spBv1.0/g/NDATA/a", None)]
    _, sessions = _life(spark, rows)
    start, end = T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=72)
    stale = {(r["check_ts"], r["node_id"], r["age_minutes"])
             for r in lifecycle.stale_nodes(sessions, start, end).collect()}
    a = {(T0 + dt.timedelta(minutes=m), "a", m - 1 if m > 0 else 0) for m in range(62, 73)}
    b = {(T0 + dt.timedelta(minutes=m), "b", m - 1) for m in range(62, 71)}
    assert {x[:2] for x in stale} == {x[:2] for x in a | b}
    assert all(x[2] > 60 for x in stale)
    counts = {r["check_ts"]: r["registered_nodes"]
              for r in lifecycle.registered_node_counts(spark, sessions, start, end).collect()}
    assert len(counts) == 72
    assert counts[T0 + dt.timedelta(minutes=1)] == 2
    assert counts[T0 + dt.timedelta(minutes=70)] == 2
    assert counts[T0 + dt.timedelta(minutes=71)] == 1


def test_rate_limits(spark):
    rows = [(i, ts(i), "spBv1.0/g/NCMD/n", None) for i in range(11)]
    rows += [(100 + i, ts(60 + i), "spBv1.0/g/DCMD/n/d", None) for i in range(10)]
    routed = ingest.route_messages(messages(spark, rows + rows[:3]))
    got = [(r["window_start"], r["commands"]) for r in lifecycle.command_rate_alerts(routed).collect()]
    assert got == [(T0, 11)]
    data = [(1000 + i, ts(120 + i * 0.01), "spBv1.0/g/NDATA/n", None) for i in range(1001)]
    routed = ingest.route_messages(messages(spark, data))
    assert [r["messages"] for r in lifecycle.data_rate_alerts(routed).collect()] == [1001]
    assert lifecycle.data_rate_alerts(routed, limit=1001).count() == 0


def tag(k, v):
    return {"key": k, "value": v}


def fld(n, num=None, text=None):
    return {"name": n, "num": num, "text": text}


def test_tagged_rows(spark):
    rows = [("trades", ts(0), [tag("symbol", "ETH-USD"), tag("side", "sell"), tag("symbol", "X")],
             [fld("price", 5000.0), fld("amount", 0.00044), fld("price", text="n/a")]),
            ("trades", ts(1), [tag("symbol", "BTC "), tag("side", "buy"), tag("venue", "v")],
             [fld("price", text="n/a"), fld("note", text="hello"), fld("empty")]),
            ("trades", ts(2), [tag("symbol", "eth-usd")], [fld("note", 3.0), fld("amount", 1.0)]),
            ("Trades", ts(3), [tag("symbol", "A")], [fld("price", text="n/a")])]
    df = spark.createDataFrame(rows, schemas.TAGGED_ROWS)
    cols = {(r["table_name"], r["column_name"], r["kind"]): r["column_type"]
            for r in tagged.tagged_table_columns(df).collect()}
    assert cols[("trades", "price", "field")] == "DOUBLE"
    assert cols[("trades", "note", "field")] == "STRING"
    assert cols[("Trades", "price", "field")] == "STRING"
    assert ("trades", "empty", "field") not in cols
    stats = tagged.column_stats(df)
    checked = tagged.check_rows(df, tagged.field_type_maps(stats))
    rej = {(r["table_name"], r["ts"], r["column_name"], r["bad_text"])
           for r in tagged.tagged_row_rejects(checked).collect()}
    assert rej == {("trades", ts(1), "price", "n/a"), ("trades", ts(2), "note", None)}
    plan = tagged_store.new_columns([("symbol", "tag", "STRING"), ("side", "tag", "STRING"), ("venue", "tag", "STRING"),
                                     ("price", "field", "DOUBLE"), ("amount", "field", "DOUBLE"),
                                     ("note", "field", "STRING")], [])
    wide = tagged.append_rows(checked, "trades", plan).collect()
    assert len(wide) == 1 and wide[0]["symbol"] == "ETH-USD" and wide[0]["price"] == 5000.0
    assert wide[0]["venue"] is None and wide[0]["note"] is None


def test_dashboard_ranges_and_labels(spark):
    sensor = spark.createDataFrame(
        [(ts(0), ts(0).date(), "n", "d1", "m", 1.0, 1, 0), (ts(10), ts(10).date(), "n", "d2", "m", 2.0, 2, 0),
         (ts(20), ts(20).date(), "o", "", "m", 3.0, 3, 0), (ts(20), ts(20).date(), "o", "d1", "m", 4.0, 3, 1)],
        "timestamp timestamp, day date, node_id string, device_id string, metric_name string, "
        "metric_value double, msg_id bigint, pos int")
    lo = int((ts(0) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    hi = lo + 20_000
    rows = dashboard.sensor_timeseries(sensor, "m", from_ms=lo, to_ms=hi).collect()
    assert [r["msg_id"] for r in rows] == [1, 2, 3, 3]
    assert dashboard.sensor_timeseries(sensor, "m", from_ms=0, to_ms=hi, now=ts(5)).count() == 1
    packed = dashboard.series_datapoints(spark, sensor, "m", device_id="d1", from_ms=lo, to_ms=hi).first()
    assert packed["target"] == "m" and [p["value"] for p in packed["datapoints"]] == [1.0, 4.0]
    empty = dashboard.series_datapoints(spark, sensor, "none", "n", "d1", lo, hi).first()
    assert empty["target"] == "none (n/d1)" and empty["datapoints"] == []
    assert [r["device_id"] for r in dashboard.available_devices(sensor).collect()] == ["d1", "d2"]
    newest = dashboard.latest_readings(sensor, limit=2).collect()
    assert [(r["msg_id"], r["pos"]) for r in newest] == [(3, 1), (3, 0)]
    with pytest.raises(ValueError):
        dashboard.latest_readings(sensor, limit=-1)
    with pytest.raises(KeyError):
        dashboard.resolve_table({"ab"}, "a/c")
    assert dashboard.resolve_table({"ab"}, "A-b") == "ab"


def test_read_messages_fails_on_schema_mismatch(spark, scratch):
    from ventwatch.sources import SchemaMismatch, read_messages
    path = str(scratch / "bad_messages")
    spark.range(3).select(F.col("id").alias("msg_id"), F.lit("x").alias("topic")).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_messages(spark, path)
