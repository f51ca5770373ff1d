"""Physical plans, write round trips and streams against batch results."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ventwatch.functions import payload
from ventwatch.operators import dashboard
from ventwatch.plans import ingest_job, jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_batch_plans(spark, sf001):
    for name in ("explode_metrics", "unregistered_data", "co2_alerts", "decode_registers",
                 "tagged_row_rejects", "filter_subscriptions"):
        plan = plan_text(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_payloads_are_parsed_once(spark, sf001):
    for name in ("explode_metrics", "node_timeseries", "node_series_datapoints", "alarm_counts", "birth_schemas"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson(") == 1, name


def test_points_are_shuffled_before_they_are_sorted(spark, sf001):
    """The sort's first pass would repeat the decode otherwise."""
    plan = plan_text(jobs.node_timeseries(spark, sf001))
    assert "rangepartitioning(timestamp" in plan and "hashpartitioning(timestamp" in plan


def test_only_whole_objects_are_read(spark):
    """Payloads made up for the test, most of them deliberately broken."""
    whole = ['{"a": 1}', ' \n{"a": "}]"} \t', "{}", '{"metrics": [1, null, "x", {"name": 1}]}']
    broken = ['{"a": 1} x', '{"a": 1}}', '{"a": 1}]', '{"a": 1}] x', '{"a": 1}, 2', '{"a": 1}{"b": 2}', "[{}]", "5", "", "null", None]
    rows = spark.createDataFrame([(text,) for text in whole + broken], "payload string")
    read = rows.select("payload", payload.strict_object(F.col("payload")).isNotNull().alias("ok")).collect()
    assert {r.payload for r in read if r.ok} == set(whole)


def test_time_range_prunes_days_and_topk(spark, sf001, scratch):
    sensor = jobs.sensor_data(spark, sf001, out=str(scratch / "sensor_plan"))
    ts = dashboard.sensor_timeseries(sensor, "room_temperature", "edge-gw-01",
                                     from_ms=1748908800000, to_ms=1748952000000)
    plan = plan_text(ts)
    assert "PartitionFilters: [isnotnull(day" in plan
    top = dashboard.latest_readings(sensor, limit=10)
    assert "TakeOrderedAndProject" in plan_text(top)


def test_scan_prunes_columns(spark, sf001):
    plan = plan_text(jobs.command_rate_alerts(spark, sf001))
    assert "ReadSchema: struct<msg_id:bigint,recv_ts:timestamp,topic:string>" in plan


def test_ingest_writes_round_trip_and_rerun(spark, sf001, scratch):
    out = str(scratch / "store")
    first = {tuple(r) for r in jobs.ingest_messages(spark, sf001, out=out).collect()}
    direct = {tuple(r) for r in jobs.device_readings(spark, sf001).collect()}
    assert first == direct
    again = {tuple(r) for r in jobs.ingest_messages(spark, sf001, out=out).collect()}
    assert again == first
    written = Path(out) / "readings"
    assert any(p.name.startswith("table_name=") for p in written.iterdir())


def test_reingest_replaces_only_its_days(spark, sf001, scratch):
    out = str(scratch / "reingest")
    jobs.ingest_messages(spark, sf001, out=out)
    path = f"{out}/readings"
    in_range = F.col("day").between("2025-06-04", "2025-06-05")
    before = ingest_job.read_readings(spark, path).collect()
    outside = {tuple(r) for r in before if not (r["day"].isoformat() in ("2025-06-04", "2025-06-05"))}
    want = {(r["msg_id"], r["pos"]) for r in before if r["day"].isoformat() in ("2025-06-04", "2025-06-05")}
    rebuilt = {(r["msg_id"], r["pos"]) for r in jobs.reingest_days(spark, sf001, readings_path=path).collect()}
    assert rebuilt == want
    jobs.reingest_days(spark, sf001, readings_path=path).count()
    after = ingest_job.read_readings(spark, path)
    assert {tuple(r) for r in after.where(~in_range).collect()} == outside
    assert after.count() == len(before)


def _split_messages(sf001: str, parts: int) -> tuple[Path, list[Path]]:
    """The messages table cut into ``parts`` files in shuffled landing order."""
    table = pq.read_table(f"{sf001}/messages.parquet")
    n = table.num_rows
    step = -(-n // parts)
    folder = Path(tempfile.mkdtemp(prefix="run-landing-"))
    files = []
    for i in range(parts):
        f = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(((i * 7) % parts) * step, step), f)
        files.append(f)
    return folder, files
