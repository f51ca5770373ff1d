"""The jobs over the sf0.01 tables compared with the sequential model."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import naive_rows
from model import Model
from ventwatch.plans import jobs


@pytest.fixture(scope="module")
def model(sf001):
    rows = naive_rows(f"{sf001}/messages.parquet", ["msg_id", "recv_ts", "topic", "payload"])
    cat = [(r[0], r[1]) for r in naive_rows(f"{sf001}/table_catalog.parquet",
                                            ["table_name", "column_type"])]
    return Model(rows, cat)


def keys(df, *cols):
    return {tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def test_decode_matches_model(spark, sf001, model):
    got = {r["msg_id"]: (r["parse_ok"], r["payload_ts"], r["seq"]) for r in
           jobs.decode_payloads(spark, sf001).collect()}
    want = {m["msg_id"]: (m["parse_ok"], m["payload_ts"] if m["parse_ok"] else None,
                          m["seq"] if m["parse_ok"] else None) for m in model.msgs}
    assert got == want


def test_explode_matches_model(spark, sf001, model):
    got = {(r["msg_id"], r["pos"]): (r["metric_name"], r["value_kind"], r["value_text"], r["data_type"])
           for r in jobs.explode_metrics(spark, sf001).collect()}
    want = {(x["msg_id"], x["pos"]): (x["metric_name"], x["value_kind"], x["value_text"], x["data_type"])
            for x in model.metrics}
    assert got == want


def test_validation_matches_model(spark, sf001, model):
    got = {r["msg_id"]: r["accepted"] for r in jobs.validate_payloads(spark, sf001).collect()}
    assert got == model.accepted


def test_catalog_and_readings_match_model(spark, sf001, model):
    frames = jobs._ingest(spark, sf001)
    cat = {r["table_name"]: r["column_type"] for r in frames.catalog.collect()}
    assert cat == model.catalog
    readings = {(r["msg_id"], r["pos"]): r.asDict() for r in frames.readings().collect()}
    assert set(readings) == set(model.readings)
    for key, want in model.readings.items():
        row = readings[key]
        for col, value in want.items():
            assert row[col] == value, (key, col)
    metric_rejects = {(r["msg_id"], r["pos"]) for r in frames.rejects().collect() if r["pos"] is not None}
    assert metric_rejects == model.metric_rejects
    n_accepted_ddata_metrics = sum(1 for x in model.metrics if x["msg_type"] == "DDATA"
                                   and model.accepted.get(x["msg_id"]))
    assert len(readings) + len(metric_rejects) == n_accepted_ddata_metrics


def test_rules_match_model(spark, sf001, model):
    want = model.rule_keys()
    for name in ("birth_control_metrics", "hardware_inventory", "node_temperature_alerts",
                 "co2_alerts", "alarm_code_alerts", "device_temperature_alerts",
                 "critical_commands"):
        assert keys(getattr(jobs, name)(spark, sf001), "msg_id", "pos") == want[name], name
    for name in ("command_audit", "parse_failures"):
        assert keys(getattr(jobs, name)(spark, sf001), "msg_id") == want[name], name


def test_lifecycle_matches_model(spark, sf001, model):
    sessions, unregistered, deaths = model.lifecycle()
    got = {r["birth_msg_id"]: (r["node_id"], r["birth_ts"], r["end_ts"], r["end_msg_id"], r["end_reason"])
           for r in jobs.node_sessions(spark, sf001).collect()}
    assert got == sessions
    assert keys(jobs.unregistered_data(spark, sf001), "msg_id") == unregistered
    got_deaths = {r["death_msg_id"]: (r["node_id"], r["birth_msg_id"], r["uptime_minutes"])
                  for r in jobs.node_deaths(spark, sf001).collect()}
    assert got_deaths == deaths


def test_checks_match_model(spark, sf001, model):
    start, end = dt.datetime(2025, 6, 2, 0, 1), dt.datetime(2025, 6, 9)
    stale = jobs.stale_nodes(spark, sf001, start, end)
    counts = {r["check_ts"]: r["registered_nodes"]
              for r in jobs.registered_node_counts(spark, sf001, start, end).collect()}
    assert len(counts) == 7 * 24 * 60
    by_check = {}
    for r in stale.collect():
        by_check.setdefault(r["check_ts"], set()).add(r["node_id"])
    for minutes in (61, 62, 600, 2000, 5000, 10079, 10080):
        c = start + dt.timedelta(minutes=minutes - 1)
        reg = model.registered_at(c)
        assert counts[c] == len(reg)
        old = {n for n, b in reg.items() if (c - b).total_seconds() // 60 > 60}
        assert by_check.get(c, set()) == old


def test_rates_match_model(spark, sf001, model):
    for limit in (1, 10):
        got = {r["window_start"]: r["commands"] for r in jobs.command_rate_alerts(spark, sf001, limit).collect()}
        assert got == model.rate_windows(("NCMD", "DCMD"), limit)
    got = {r["window_start"]: r["messages"] for r in jobs.data_rate_alerts(spark, sf001, 1).collect()}
    assert got == model.rate_windows(("NDATA", "DDATA"), 1)
