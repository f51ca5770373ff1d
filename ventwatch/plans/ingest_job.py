"""Batch ingest: one JSON parse, a staged decode, and every store output.

Plan shape:

1. Route raw message rows, keep NBIRTH, DDATA and NDATA, drop repeated
   deliveries (one shuffle on msg_id) and decode each payload once.
2. Stage the decoded messages (typed metrics array, no payload text) as
   Parquet under the checkpoint root.  Every later output reads this copy with
   column pruning, and it survives executor loss.
3. Aggregate table declarations to the metric catalog (partial aggregation,
   one row per table per task), stage it, and broadcast it after checking its
   row count.
4. Derive readings, rejects, receipts, node_data and sensor_data from the
   staged table; readings are partitioned on (table_name, day, hour) so a busy
   table-day is split across tasks and files are sorted by time for row-group
   skipping.  Receipts and sensor_data come from the readings as written.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventwatch import schemas
from ventwatch.functions.timecols import utc_day
from ventwatch.operators import common, ingest
from ventwatch.session import stage

INGEST_TYPES = ("NBIRTH", "DDATA", "NDATA")
CATALOG = ("table_name string, column_type string, value_column string, source string, "
           "first_recv_ts timestamp, first_msg_id long")


@dataclass
class IngestFrames:
    """The decoded message table and the catalog every store output needs."""

    spark: SparkSession
    decoded: DataFrame
    catalog: DataFrame

    @classmethod
    def build(cls, spark: SparkSession, raw_messages: DataFrame,
              table_catalog: DataFrame | None = None, time_unit: str = "s",
              types=INGEST_TYPES, staged: bool = True) -> "IngestFrames":
        decoded = cls.decode(raw_messages, time_unit, types)
        if staged:
            decoded = stage(decoded, spark, "decoded")
        decls = ingest.declarations(cls._resolved(decoded))
        catalog = ingest.metric_catalog(decls, table_catalog)
        if staged:
            catalog = stage(catalog, spark, "catalog")
        return cls(spark, decoded, catalog)

    @staticmethod
    def decode(raw_messages: DataFrame, time_unit: str = "s", types=INGEST_TYPES) -> DataFrame:
        """Distinct messages of ``types`` with their metrics and the strict check's verdict."""
        routed = ingest.routed_messages(raw_messages, types=types)
        return ingest.annotate_validation(ingest.decode_payloads(routed, time_unit).drop("payload"))

    @staticmethod
    def _resolved(decoded: DataFrame) -> DataFrame:
        return ingest.resolve_metric_schema(
            ingest.explode_metrics(decoded, extra=["topic", "seq", "accepted"]))

    # ------------------------------------------------------------ outputs
    @property
    def resolved(self) -> DataFrame:
        return self._resolved(self.decoded)

    @property
    def validated(self) -> DataFrame:
        return self.decoded.where(F.col("msg_type").isin(*ingest.STORE_TYPES))

    def declarations(self) -> DataFrame:
        return ingest.declarations(self.resolved)

    def classified(self) -> DataFrame:
        catalog = common.bounded_broadcast(self.catalog)
        accepted_ddata = self.resolved.where((F.col("msg_type") == "DDATA") & F.col("accepted"))
        return ingest.classify_ddata_metrics(accepted_ddata, catalog)

    def readings(self) -> DataFrame:
        return ingest.device_readings(self.classified())

    def rejects(self) -> DataFrame:
        return ingest.ingest_rejects(self.validated, self.classified())

    def receipts(self) -> DataFrame:
        return ingest.ingest_receipts(self.validated, self.readings())

    def node_data(self) -> DataFrame:
        return ingest.node_readings(self.resolved)

    def sensor_data(self) -> DataFrame:
        return ingest.sensor_data(self.readings())


def write_readings(readings: DataFrame, path: str, mode: str = "overwrite",
                   dynamic: bool = False) -> None:
    """Write readings partitioned by table_name and day, sorted by time."""
    (readings.select(*schemas.READING_COLUMNS)
     .repartition("table_name", "day", F.hour("timestamp"))
     .sortWithinPartitions("table_name", "day", "timestamp", "msg_id", "pos")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .partitionBy("table_name", "day").parquet(path))


def write_by_day(df: DataFrame, path: str, ts_col: str = "timestamp", mode: str = "overwrite",
                 dynamic: bool = False) -> None:
    """Write a long table partitioned by its ``day`` column, sorted by time."""
    (df.repartition("day", F.hour(ts_col)).sortWithinPartitions("day", ts_col)
     .write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .partitionBy("day").parquet(path))


def empty_vanished(stored: DataFrame, kept: DataFrame, keys: list[str]) -> None:
    """Overwrite with no rows each folder of ``stored`` whose partition ``keys`` are not among ``kept``."""
    folder = F.regexp_extract(F.input_file_name(), "^(.*)/[^/]*$", 1)
    stale = (stored.select(*keys, folder.alias("folder")).distinct()
             .join(kept.select(*keys).distinct(), keys, "left_anti").select("folder").distinct())
    nothing = kept.drop(*keys).limit(0)
    for row in stale.collect():  # partitions that vanished, named by folder
        nothing.write.mode("overwrite").parquet(unquote(row["folder"]))


def ingest_messages(spark: SparkSession, raw_messages: DataFrame, table_catalog: DataFrame | None,
                    out: str, time_unit: str = "s") -> dict[str, str]:
    """Run the whole store path and write every table under ``out``.

    Outputs (all overwritten, so a rerun on the same input leaves them
    unchanged): ``readings`` (partitioned by table_name and day),
    ``catalog``, ``rejects``, ``receipts``, ``node_data`` and ``sensor_data``
    (both partitioned by day).  Returns the paths written.
    """
    frames = IngestFrames.build(spark, raw_messages, table_catalog, time_unit)
    paths = {name: f"{out.rstrip('/')}/{name}" for name in
             ("readings", "catalog", "rejects", "receipts", "node_data", "sensor_data")}
    write_readings(frames.readings(), paths["readings"])
    stored = read_readings(spark, paths["readings"])
    frames.catalog.write.mode("overwrite").parquet(paths["catalog"])
    frames.rejects().write.mode("overwrite").parquet(paths["rejects"])
    ingest.ingest_receipts(frames.validated, stored).write.mode("overwrite").parquet(paths["receipts"])
    write_by_day(frames.node_data(), paths["node_data"])
    write_by_day(ingest.sensor_data(stored), paths["sensor_data"])
    return paths


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Stored readings with their fixed schema (partition values included)."""
    return spark.read.schema(schemas.READINGS).parquet(path)


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    """The metric catalog of the store that :func:`ingest_messages` wrote, later changes included."""
    stored = spark.read.schema(f"{CATALOG}, version int").parquet(f"{store.rstrip('/')}/catalog")
    row = F.struct(*[c for c in stored.columns if c != "version"])
    return (stored.groupBy("table_name").agg(F.max_by(row, F.coalesce("version", F.lit(0))).alias("row"))
            .select("row.*"))


def change_catalog(spark: SparkSession, store: str, rows: DataFrame) -> None:
    """Add ``rows`` to a store's catalog; each replaces the table's earlier row.

    Changes are appended under a new version, so the catalog can be read at any moment of it.
    """
    path = f"{store.rstrip('/')}/catalog"
    version = spark.read.schema("version int").parquet(path).agg(F.max("version")).first()[0] or 0
    rows.withColumn("version", F.lit(version + 1)).coalesce(1).write.mode("append").parquet(path)


def reingest_days(spark: SparkSession, raw_messages: DataFrame, table_catalog: DataFrame | None,
                  readings_path: str, from_day, to_day, time_unit: str = "s") -> DataFrame:
    """Rebuild the readings of payload days ``from_day``..``to_day`` in place.

    The catalog is built from the whole message history; readings are
    recomputed only for messages whose payload day lies in the range.  Their
    partitions are replaced, and partitions in the range that no longer have
    rows, say because a table changed its type, are overwritten with none.
    Returns the rebuilt rows.
    """
    frames = IngestFrames.build(spark, raw_messages, table_catalog, time_unit, types=ingest.STORE_TYPES)

    def in_range(day):
        return day.between(F.lit(str(from_day)).cast("date"), F.lit(str(to_day)).cast("date"))

    ranged = IngestFrames(spark, frames.decoded.where(in_range(utc_day(F.col("payload_ts")))), frames.catalog)
    rebuilt = stage(ranged.readings().select(*schemas.READING_COLUMNS), spark, "rebuilt")
    write_readings(rebuilt, readings_path, dynamic=True)

    empty_vanished(read_readings(spark, readings_path).where(in_range(F.col("day"))), rebuilt, ["table_name", "day"])
    return rebuilt
