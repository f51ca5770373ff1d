"""Changes to an existing store, and landed files that lack a column."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from test_monitor_state import rows_of
from test_reruns_and_empty_tables import message
from ventwatch import schemas, sources
from ventwatch.plans import ingest_job, jobs, store_changes

CORRECTIONS = {"fan_speed": "INT", "humidity": "DOUBLE"}
TABLES = ("readings", "sensor_data", "rejects", "node_data")


def contents(spark, store):
    """Every table of a store as sorted rows; the catalog as its types."""
    schema = {"readings": schemas.READINGS, "sensor_data": schemas.SENSOR_DATA, "node_data": schemas.NODE_DATA}
    found = {}
    for name in TABLES:
        reader = spark.read.schema(schema[name]) if name in schema else spark.read
        found[name] = rows_of(reader.parquet(f"{store}/{name}"), *(schema[name].names if name in schema else ["*"]))
    found["catalog"] = rows_of(ingest_job.read_catalog(spark, store), "table_name", "column_type", "value_column")
    return found


def ingest(spark, data, store, corrections=None):
    catalog = jobs.table_catalog(spark, data)
    for name, column_type in (corrections or {}).items():
        catalog = catalog.withColumn("column_type", F.when(F.col("table_name") == name, column_type).otherwise(F.col("column_type")))
    ingest_job.ingest_messages(spark, jobs.raw_messages(spark, data), catalog, store)


@pytest.fixture(scope="module")
def store(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("changed") / "store")
    ingest(spark, sf001, path)
    return path


def test_wrong_corrections_change_nothing(spark, sf001, store):
    before = contents(spark, store)
    with pytest.raises(KeyError):
        jobs.retype_metric_tables(spark, sf001, store, {"humidity": "DOUBLE", "Humidity": "DOUBLE"})
    with pytest.raises(ValueError):
        jobs.retype_metric_tables(spark, sf001, store, {"humidity": "FLOAT"})
    assert contents(spark, store) == before


def test_retyped_tables_equal_an_ingest_with_the_right_types(spark, sf001, store, tmp_path):
    before = contents(spark, store)
    ingest(spark, sf001, str(tmp_path / "want"), CORRECTIONS)
    want = contents(spark, str(tmp_path / "want"))
    for _ in range(2):
        got = jobs.retype_metric_tables(spark, sf001, store, CORRECTIONS)
        assert contents(spark, store) == want
    assert want["readings"] != before["readings"] and {r.table_name for r in got.collect()} == set(CORRECTIONS)


def test_a_type_that_nothing_fits_empties_the_table(spark, tmp_path):
    data = str(tmp_path / "data")
    rows = [message(1, "DDATA", "n", [("t", "Float", 2.5)], 1, "d"), message(2, "DDATA", "n", [("s", "String", "on")], 2, "d")]
    spark.createDataFrame(rows, schemas.MESSAGES).write.parquet(f"{data}/messages.parquet")
    spark.createDataFrame([], schemas.TABLE_CATALOG).write.parquet(f"{data}/table_catalog.parquet")
    store = str(tmp_path / "store")
    ingest(spark, data, store)
    assert jobs.retype_metric_tables(spark, data, store, {"t": "BOOLEAN"}).count() == 0
    found = contents(spark, store)
    assert found["sensor_data"] == [] and len(found["readings"]) == 1 and len(found["rejects"]) == 1
    assert jobs.retype_metric_tables(spark, data, store, {"t": "DOUBLE"}).count() == 1
    assert len(contents(spark, store)["sensor_data"]) == 1 and contents(spark, store)["rejects"] == []


def test_unit_polls_join_the_store(spark, sf001, store):
    before = contents(spark, store)
    types = {name: column_type for name, column_type, _ in before["catalog"]}
    modes = {"run_mode", "control_mode", "commanded_mode"}
    want = []
    for r in jobs.decode_registers(spark, sf001).collect():
        if r.field and r.raw is not None and r.error_code is None:
            is_mode = r.field in modes
            if types.get(r.field, "STRING" if is_mode else "DOUBLE") == ("STRING" if is_mode else "DOUBLE"):
                want.append((r.cycle_id, r.op, r.address, r.field, r.poll_ts.date(), r.poll_ts, r.unit_id,
                             None if is_mode else r.value, r.label if is_mode else None))
    for _ in range(2):
        got = rows_of(jobs.store_unit_polls(spark, sf001, store))
        assert got == sorted(want, key=str) and len(got) > 100
        after = contents(spark, store)
        assert after["readings"] == before["readings"] and after["rejects"] == before["rejects"]
        assert set(before["catalog"]) <= set(after["catalog"]) and modes <= {name for name, *_ in after["catalog"]}
        numeric = [(r[5], r[4], r[6], "", r[3], r[7], None, None) for r in want if r[8] is None]
        assert after["sensor_data"] == sorted(before["sensor_data"] + numeric, key=str)
    assert jobs.metric_table(spark, sf001, "run_mode", store).count() == sum(r[3] == "run_mode" for r in want)
    assert jobs.recent_rows(spark, sf001, "room_temp", 200, 5, store=store).count() == 5


def test_unit_readings_of_another_type_are_refused(spark, sf001, store, tmp_path):
    path = str(tmp_path / "store")
    ingest(spark, sf001, path)
    ingest_job.change_catalog(spark, path, spark.createDataFrame(
        [("run_mode", "LONG", "value_long", "existing", None, None)], ingest_job.CATALOG))
    tables = {r.table_name for r in jobs.store_unit_polls(spark, sf001, path).collect()}
    refused = spark.read.parquet(f"{path}/unit_rejects")
    assert "run_mode" not in tables and "room_temp" in tables
    assert [r.table_name for r in refused.select("table_name").distinct().collect()] == ["run_mode"]


@pytest.mark.parametrize("column", ["msg_id", "recv_ts", "topic", "payload"])
@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_one_file_without_a_column_fails_the_read(spark, tmp_path, fmt, column):
    rows = [message(i, "NDATA", "n", [("t", "Float", 1.0)], i) for i in (1, 2)]
    rows.append((3, dt.datetime(2025, 6, 2), "spBv1.0/g/NDATA/n", None))
    whole = spark.createDataFrame(rows, schemas.MESSAGES)
    path = str(tmp_path / "messages")
    writer = {"ignoreNullFields": "false"} if fmt == "json" else {}
    for _ in range(2):
        whole.coalesce(1).write.mode("append").options(**writer).format(fmt).save(path)
    assert sources.read_messages(spark, path, fmt).count() == 3
    whole.drop(column).coalesce(1).write.mode("append").options(**writer).format(fmt).save(path)
    with pytest.raises((sources.SchemaMismatch, PySparkException)):
        sources.read_messages(spark, path, fmt).collect()
