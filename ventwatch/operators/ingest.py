"""The store path: messages to typed per-metric readings.

Each function maps DataFrames to a DataFrame with built-in column
expressions only, so the same code runs on batch and streaming input.
Repeated deliveries of a message are identical rows; every job drops them by
its own output key at the narrowest point (see :func:`routed_messages`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwatch.functions import naming, payload, topics
from ventwatch.functions.timecols import utc_day, utc_iso_seconds

STORE_TYPES = ("NBIRTH", "DDATA")
INPUTS_PREFIX = "Inputs/"
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


# ---------------------------------------------------------------- routing

def route_messages(messages: DataFrame) -> DataFrame:
    """Add group_id, msg_type, node_id and device_id parsed from the topic."""
    topic = F.col("topic")
    ids = topics.topic_ids(topic)
    return messages.select(
        "*",
        ids["group_id"].alias("group_id"),
        topics.message_type(topic).alias("msg_type"),
        ids["node_id"].alias("node_id"),
        ids["device_id"].alias("device_id"),
    )


def routed_messages(raw: DataFrame, types=None, dedup: bool = True) -> DataFrame:
    """Route raw message rows, keep ``types`` and drop repeated deliveries.

    The type filter runs before the de-duplicating shuffle, so only the rows a
    job needs are shuffled.
    """
    routed = route_messages(raw)
    if types is not None:
        routed = routed.where(topics.type_prefilter(F.col("topic"), types)
                              & F.col("msg_type").isin(*types))
    return routed.dropDuplicates(["msg_id"]) if dedup else routed


# --------------------------------------------------------------- decoding

def decode_payloads(routed: DataFrame, time_unit: str = "s") -> DataFrame:
    """Lenient decode: parse_ok, payload_ts, seq, n_metrics and typed metrics.

    ``metrics`` is an array of structs (see :data:`ventwatch.schemas.METRIC`,
    plus an ``issue`` text used by strict validation).  It is null when the
    payload does not parse or has no ``metrics`` array.
    """
    v = F.col("_v")
    with_variant = routed.select("*", payload.strict_object(F.col("payload")).alias("_v"))
    metrics = F.expr(payload.typed_metrics_sql(f"try_variant_get(_v, '$.metrics', '{payload.RAW_METRICS}')"))
    decoded = with_variant.select(
        *[c for c in routed.columns],
        v.isNotNull().alias("parse_ok"),
        payload.epoch_to_timestamp(payload.json_integer(payload.field(v, "timestamp")),
                                   time_unit).alias("payload_ts"),
        payload.json_integer(payload.field(v, "seq")).alias("seq"),
        metrics.alias("metrics"),
    )
    n = F.when(~F.col("parse_ok"), F.lit(None).cast("int")) \
        .when(F.col("metrics").isNull(), F.lit(0)).otherwise(F.size("metrics"))
    return decoded.withColumn("n_metrics", n)


def validate_payloads(decoded: DataFrame) -> DataFrame:
    """Strict check of NBIRTH and DDATA payloads: adds ``accepted`` and ``reason``."""
    return annotate_validation(decoded.where(F.col("msg_type").isin(*STORE_TYPES)))


def annotate_validation(decoded: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` to NBIRTH and DDATA rows (null for others)."""
    bad = F.filter("metrics", lambda m: m["issue"].isNotNull())
    first_bad = F.get(bad, 0)
    reason = (
        F.when(~F.col("parse_ok"), F.lit("payload is not one JSON object"))
        .when(F.col("payload_ts").isNull(),
              F.lit("timestamp missing or not epoch seconds in years 1-9999"))
        .when(F.col("seq").isNull(), F.lit("seq missing or not a JSON integer"))
        .when(F.col("metrics").isNull(), F.lit("metrics missing or not an array"))
        .when(F.size(bad) > 0, F.concat(F.lit("metric "), first_bad["pos"].cast("string"),
                                        F.lit(": "), first_bad["issue"]))
        .when((F.col("msg_type") == "DDATA") & (F.col("device_id") == ""),
              F.lit("DDATA topic has no device level"))
    )
    store = F.col("msg_type").isin(*STORE_TYPES)
    return (decoded.withColumn("reason", F.when(store, reason))
            .withColumn("accepted", F.when(store, F.col("reason").isNull())))


METRIC_ROW = ["msg_id", "recv_ts", "msg_type", "group_id", "node_id", "device_id", "payload_ts"]


def decode_metrics(routed: DataFrame, time_unit: str = "s") -> DataFrame:
    """The rows of ``explode_metrics(decode_payloads(routed))``, without building the arrays between."""
    v = F.col("_v")
    decoded = routed.select("*", payload.strict_object(F.col("payload")).alias("_v")).select(
        *METRIC_ROW[:-1],
        payload.epoch_to_timestamp(payload.json_integer(payload.field(v, "timestamp")), time_unit).alias("payload_ts"),
        F.expr(f"try_variant_get(_v, '$.metrics', '{payload.RAW_METRICS}')").alias("_metrics"))
    # the outer form and the tied time keep filters from repeating the decode, as in explode_metrics
    rows = decoded.select(*METRIC_ROW, F.posexplode_outer("_metrics").alias("_at", "_item")).where(F.col("_at").isNotNull())
    rows = rows.withColumn("payload_ts", F.when(F.col("_at") >= 0, F.col("payload_ts")))
    return payload.typed_metric_rows(rows, "_item", "_at")


def explode_metrics(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per metric of every parsed payload, in array order."""
    keep = METRIC_ROW + [c for c in (extra or []) if c not in METRIC_ROW]
    # ``inline`` would have Spark filter out empty arrays beforehand, and that filter runs the
    # whole decode a second time.  The outer form makes a row of nulls of them, dropped here.
    rows = decoded.select(*keep, F.inline_outer("metrics")).where(F.col("pos").isNotNull())
    # Later filters on what the payload says would move below the decode too, and run it for
    # each of their terms, so these columns are tied to the metric's position.
    return rows.select(*[F.when(F.col("pos") >= 0, F.col(c)).alias(c) if c in ("payload_ts", "accepted") else c
                         for c in rows.columns])


def resolve_metric_schema(metrics: DataFrame) -> DataFrame:
    """Add table_name, column_type and value_column by the store's rules."""
    ctype = naming.column_type(F.col("data_type"), F.col("value_kind"))
    return metrics.select(
        "*",
        naming.table_name(F.col("metric_name")).alias("table_name"),
        ctype.alias("column_type"),
        naming.value_column(ctype).alias("value_column"),
    )


# ----------------------------------------------------------------- catalog

def birth_schemas(accepted_metrics: DataFrame) -> DataFrame:
    """Declarations of accepted NBIRTH metrics under ``Inputs/``."""
    return (accepted_metrics
            .where((F.col("msg_type") == "NBIRTH") & F.col("accepted")
                   & F.col("metric_name").startswith(INPUTS_PREFIX)
                   & (F.col("table_name") != ""))
            .select("msg_id", "pos", "recv_ts", "node_id", "metric_name",
                    "table_name", "column_type"))


def declarations(accepted_metrics: DataFrame) -> DataFrame:
    """Every table declaration: birth schemas plus all accepted DDATA metrics."""
    births = birth_schemas(accepted_metrics).withColumn("source", F.lit("birth"))
    data = (accepted_metrics
            .where((F.col("msg_type") == "DDATA") & F.col("accepted") & (F.col("table_name") != ""))
            .select("msg_id", "pos", "recv_ts", "node_id", "metric_name", "table_name",
                    "column_type", F.lit("data").alias("source")))
    return births.unionByName(data)


def earliest_declarations(decls: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Per table, the earliest declaration in (recv_ts, msg_id, pos) order.

    ``previous`` is an earlier result of this function; merging with it gives
    the same answer as aggregating all declarations at once, so a catalog can
    be extended batch by batch.  The ``min`` over a struct aggregates
    partially before the shuffle: each task sends at most one row per table.
    """
    rows = decls.select("table_name", F.col("recv_ts").alias("first_recv_ts"),
                        F.col("msg_id").alias("first_msg_id"), F.col("pos").alias("first_pos"),
                        "column_type", "source")
    if previous is not None:
        rows = rows.unionByName(previous.select(*rows.columns))
    order = F.struct("first_recv_ts", "first_msg_id", "first_pos", "column_type", "source")
    return (rows.groupBy("table_name").agg(F.min(order).alias("f"))
            .select("table_name", "f.first_recv_ts", "f.first_msg_id", "f.first_pos",
                    "f.column_type", "f.source"))


def metric_catalog(decls: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per table: existing tables win, else the earliest declaration."""
    return catalog_from_earliest(earliest_declarations(decls), existing)


def catalog_from_earliest(earliest: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The metric catalog from :func:`earliest_declarations` and existing tables."""
    first = earliest.select("table_name", "column_type", "source", "first_recv_ts", "first_msg_id")
    if existing is not None:
        old = (existing.where(F.col("table_name") != "")
               .select("table_name", "column_type", F.lit("existing").alias("source"),
                       F.col("created_ts").alias("first_recv_ts"),
                       F.lit(None).cast("bigint").alias("first_msg_id")))
        first = first.join(old.select("table_name"), "table_name", "left_anti").unionByName(old)
    return first.select("table_name", "column_type",
                        naming.value_column(F.col("column_type")).alias("value_column"),
                        "source", "first_recv_ts", "first_msg_id")


# ----------------------------------------------------------------- readings

def _fits(table_type, declared_type, kind, value_long):
    clash = (declared_type == "STRING") != (table_type == "STRING")
    fits = (F.when(table_type == "DOUBLE", kind.isin("int", "float"))
            .when(table_type == "LONG", kind == "int")
            .when(table_type == "INT", (kind == "int") & value_long.between(INT32_MIN, INT32_MAX))
            .when(table_type == "BOOLEAN", kind == "bool")
            .when(table_type == "STRING", F.lit(True))
            .otherwise(F.lit(False)))
    return clash, fits


def classify_ddata_metrics(accepted_metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted DDATA metrics checked against the catalog.

    Adds ``table_type`` and ``reject`` (null when the metric is stored) and the
    typed value columns of a reading.  ``catalog`` should be small and is
    joined as the build side.
    """
    cat = catalog.select("table_name", F.col("column_type").alias("table_type"))
    m = (accepted_metrics
         .where((F.col("msg_type") == "DDATA") & F.col("accepted"))
         .join(cat, "table_name", "left"))
    ttype = F.col("table_type")
    clash, fits = _fits(ttype, F.col("column_type"), F.col("value_kind"), F.col("value_long"))
    reject = (F.when(F.col("table_name") == "", F.lit("empty table name"))
              .when(ttype.isNull(), F.lit("table not in catalog"))
              .when(clash, F.concat(F.lit("declared "), F.col("column_type"),
                                    F.lit(" clashes with table type "), ttype))
              .when(~fits, F.concat(F.lit("value does not fit "), ttype)))
    return m.select(
        "*",
        reject.alias("reject"),
        F.when(ttype == "DOUBLE", F.col("value_double")).alias("r_double"),
        F.when(ttype.isin("LONG", "INT"), F.col("value_long")).alias("r_long"),
        F.when(ttype == "BOOLEAN", F.col("value_bool")).alias("r_bool"),
        F.when(ttype == "STRING", F.col("value_text")).alias("r_status"),
    )


def device_readings(classified: DataFrame) -> DataFrame:
    """Stored readings: one typed row per fitting accepted DDATA metric."""
    return (classified.where(F.col("reject").isNull())
            .select("table_name",
                    utc_day(F.col("payload_ts")).alias("day"),
                    F.col("payload_ts").alias("timestamp"),
                    "group_id", "node_id", "device_id", "metric_name",
                    F.col("r_double").alias("value_double"),
                    F.col("r_long").alias("value_long"),
                    F.col("r_bool").alias("value_bool"),
                    F.col("r_status").alias("status"),
                    "seq", "msg_id", "pos"))


def ingest_rejects(validated: DataFrame, classified: DataFrame) -> DataFrame:
    """Quarantine: rejected NBIRTH/DDATA messages and unstored DDATA metrics."""
    messages = (validated.where(~F.col("accepted"))
                .select("msg_id", F.lit(None).cast("int").alias("pos"), "msg_type", "topic",
                        "recv_ts", "reason"))
    metrics = (classified.where(F.col("reject").isNotNull())
               .select("msg_id", "pos", "msg_type", "topic", "recv_ts",
                       F.col("reject").alias("reason")))
    return messages.unionByName(metrics)


def ingest_receipts(validated: DataFrame, readings: DataFrame) -> DataFrame:
    """One receipt per accepted NBIRTH or DDATA message.

    NBIRTH receipts count ``Inputs/`` declarations from the message itself;
    DDATA receipts count stored readings, aggregated per message before the
    join so the shuffle carries one row per message.
    """
    acc = validated.where(F.col("accepted"))
    inputs = F.size(F.filter("metrics", lambda m: m["metric_name"].startswith(INPUTS_PREFIX)))
    stored = readings.groupBy("msg_id").agg(F.count(F.lit(1)).cast("int").alias("stored"))
    is_birth = F.col("msg_type") == "NBIRTH"
    return (acc.join(stored, "msg_id", "left")
            .select("msg_id", "msg_type", "group_id", "node_id",
                    F.when(is_birth, F.lit(None).cast("string")).otherwise(F.col("device_id"))
                    .alias("device_id"),
                    F.col("seq").alias("sequence"),
                    utc_iso_seconds(F.col("payload_ts")).alias("timestamp_iso"),
                    F.when(is_birth, inputs).cast("int").alias("tables_created"),
                    F.when(~is_birth, F.coalesce(F.col("stored"), F.lit(0))).cast("int")
                    .alias("inserted_metrics")))


def node_readings(metrics: DataFrame) -> DataFrame:
    """node_data: NDATA metrics with a payload time, flagged as alarms by name."""
    name = F.col("metric_name")
    value = (F.when(F.col("value_kind").isin("int", "float"), F.col("value_double"))
             .when(F.col("value_kind") == "bool",
                   F.when(F.col("value_bool"), F.lit(1.0)).otherwise(F.lit(0.0))))
    return (metrics.where((F.col("msg_type") == "NDATA") & F.col("payload_ts").isNotNull())
            .select(F.col("payload_ts").alias("timestamp"),
                    utc_day(F.col("payload_ts")).alias("day"),
                    "node_id", "metric_name",
                    value.alias("metric_value"),
                    (name.contains("Alarms") | name.contains("Emergency")).alias("is_alarm"),
                    "msg_id", "pos"))


def sensor_data(readings: DataFrame) -> DataFrame:
    """sensor_data: readings of numeric and boolean tables as one long table.

    The table type travels with each reading (only STRING tables set
    ``status``), so no join is needed.
    """
    value = F.coalesce(F.col("value_double"), F.col("value_long").cast("double"),
                       F.when(F.col("value_bool"), F.lit(1.0))
                       .when(~F.col("value_bool"), F.lit(0.0)))
    return (readings.where(F.col("status").isNull())
            .select("timestamp", "day", "node_id", "device_id",
                    F.col("table_name").alias("metric_name"),
                    value.alias("metric_value"), "msg_id", "pos"))


def metric_table(readings: DataFrame, catalog_names: set[str] | None, name: str) -> DataFrame:
    """All rows of one per-metric table, as the store holds it."""
    if catalog_names is not None and name not in catalog_names:
        raise KeyError(f"no metric table named {name!r}")
    value = F.coalesce(F.col("value_double"), F.col("value_long").cast("double"),
                       F.when(F.col("value_bool"), F.lit(1.0))
                       .when(~F.col("value_bool"), F.lit(0.0)))
    return (readings.where(F.col("table_name") == name)
            .select("timestamp", F.col("node_id").alias("node_name"),
                    F.col("device_id").alias("device_name"),
                    value.alias("value"), "status", "msg_id", "pos"))
