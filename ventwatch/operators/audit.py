"""The monitor: every finding in one audit table, plus summaries.

:class:`MonitorFrames` routes and de-duplicates the messages once, decodes
the payloads the monitor parses (NBIRTH, NDATA, DDATA and NCMD) once, and
optionally stages that table.  Every rule then reads it with column pruning,
and the audit log is the union of their rows mapped to one shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventwatch import schemas
from ventwatch.functions.timecols import utc_day
from ventwatch.operators import ingest, lifecycle, rules
from ventwatch.session import stage

# Audit levels, lowest first.
LEVELS = ("debug", "info", "warning", "error", "critical")


@dataclass
class MonitorFrames:
    """Distinct routed messages with the monitor's lenient decode."""

    spark: SparkSession
    messages: DataFrame
    bucket_seconds: int = lifecycle.DEFAULT_BUCKET_SECONDS

    @classmethod
    def build(cls, spark: SparkSession, raw_messages: DataFrame, staged: bool = True,
              bucket_seconds: int = lifecycle.DEFAULT_BUCKET_SECONDS,
              time_unit: str = "s") -> "MonitorFrames":
        routed = ingest.routed_messages(raw_messages)
        parsed_types = F.col("msg_type").isin(*rules.PARSED_TYPES)
        decoded = ingest.decode_payloads(
            routed.withColumn("payload", F.when(parsed_types, F.col("payload"))), time_unit)
        decoded = (decoded
                   .withColumn("parse_ok", F.when(parsed_types, F.col("parse_ok")))
                   .drop("payload"))
        if staged:
            decoded = stage(decoded, spark, "monitor")
        return cls(spark, decoded, bucket_seconds)

    @property
    def metrics(self) -> DataFrame:
        return ingest.explode_metrics(self.messages.where(F.col("msg_type").isin(*rules.PARSED_TYPES)))

    def sessions(self) -> DataFrame:
        return lifecycle.node_sessions(self.messages, self.bucket_seconds)


def _audit(df: DataFrame, ts: str, channel: str, level: str, rule, **cols) -> DataFrame:
    """Map one rule's rows to the audit columns; absent fields are null."""
    out = []
    for name, field in zip(schemas.AUDIT_COLUMNS, schemas.AUDIT.fields):
        if name == "ts":
            expr = F.col(ts)
        elif name == "channel":
            expr = F.lit(channel)
        elif name == "level":
            expr = F.lit(level)
        elif name == "rule":
            expr = F.lit(rule) if isinstance(rule, str) else rule
        elif name in cols:
            src = cols[name]
            expr = F.col(src) if isinstance(src, str) else src
        elif name in df.columns and name in ("msg_id", "pos", "node_id", "device_id", "metric_name"):
            expr = F.col(name)
        else:
            expr = F.lit(None)
        out.append(expr.cast(field.dataType).alias(name))
    return df.select(*out)


#: Channel, level and reported value of the rules about single metrics.
METRIC_RULES = {
    "birth_control": ("security", "info", "value_text"),
    "hardware": ("access", "info", "value_text"),
    "node_temperature": ("security", "warning", "value_double"),
    "co2": ("security", "error", "value_double"),
    "alarm_code": ("security", "error", "code"),
    "device_temperature": ("security", "warning", "value_double"),
    "critical_command": ("security", "critical", "value_text"),
}
ALERT_RULES = ("node_temperature", "co2", "alarm_code", "device_temperature")


def metric_findings(metrics: DataFrame, rule_names=tuple(METRIC_RULES)) -> DataFrame:
    """Audit rows of all rules about single metrics, in one pass; a metric may fire several."""
    conditions, text, number = rules.metric_conditions(), F.lit(None).cast("string"), F.lit(None).cast("double")
    found, any_fires = [], F.lit(False)
    for name in rule_names:
        channel, level, value = METRIC_RULES[name]
        any_fires = any_fires | conditions[name]
        value_num = {"value_double": F.col("value_double"), "code": rules.truncated(F.col("value_double"))}.get(value, number)
        found.append(F.when(conditions[name], F.struct(
            F.lit(channel).alias("channel"), F.lit(level).alias("level"), F.lit(name).alias("rule"),
            (F.col("value_text") if value == "value_text" else text).alias("value_text"), value_num.alias("value_num"),
            # a rule reports a device or a metric name only where that tells more than the rule itself
            F.when(F.lit(name == "device_temperature"), F.col("device_id")).alias("device_id"),
            F.when(F.lit(name not in ("device_temperature", "hardware")), F.col("metric_name")).alias("metric_name"))))
    return (metrics.where(any_fires).select(F.col("recv_ts").alias("ts"), "msg_id", "pos", "node_id",
                                            F.inline(F.array_compact(F.array(*found))))
            .select(*schemas.AUDIT_COLUMNS))


def message_findings(frames: MonitorFrames) -> DataFrame:
    """Audit rows that follow from a message alone, whatever arrived before it."""
    msgs = frames.messages
    return (metric_findings(frames.metrics)
            .unionByName(_audit(rules.command_audit(msgs, dedup=False), "recv_ts", "security", "warning",
                                "command", value_text="topic"))
            .unionByName(_audit(rules.parse_failures(msgs, dedup=False), "recv_ts", "security", "error",
                                "parse_failure", value_text="topic"))
            .unionByName(rules.message_audit(msgs, dedup=False).select(
                F.col("recv_ts").alias("ts"), "channel", "level", F.col("event").alias("rule"),
                "msg_id", F.lit(None).cast("int").alias("pos"), "node_id",
                F.lit(None).cast("string").alias("device_id"),
                F.lit(None).cast("string").alias("metric_name"),
                F.when(F.col("event") != "birth_seq", F.col("topic")).alias("value_text"),
                F.col("seq").cast("double").alias("value_num"))))


def registry_findings(spark: SparkSession, data: DataFrame, sessions: DataFrame, checks: list[tuple],
                      min_uptime_minutes: int = 5, max_age_minutes: int = 60,
                      bucket_seconds: int = lifecycle.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Audit rows about registered nodes; ``checks`` are ranges of minute checks, as first and last."""
    deaths = lifecycle.node_deaths(sessions, min_uptime_minutes)
    found = _audit(lifecycle.unregistered_data(data, sessions, bucket_seconds), "recv_ts",
                   "security", "warning", "unregistered_data", value_text="topic")
    found = found.unionByName(_audit(deaths.where(F.col("unexpected")), "death_ts", "security", "error",
                                     "unexpected_death", msg_id="death_msg_id", value_num="uptime_minutes"))
    found = found.unionByName(_audit(deaths.where(~F.col("unexpected")), "death_ts", "sparkplug", "info",
                                     "normal_death", msg_id="death_msg_id", value_num="uptime_minutes"))
    for start, end in checks:
        found = found.unionByName(_audit(lifecycle.stale_nodes(sessions, start, end, max_age_minutes),
                                         "check_ts", "security", "warning", "stale_node", value_num="age_minutes"))
        found = found.unionByName(_audit(lifecycle.registered_node_counts(spark, sessions, start, end),
                                         "check_ts", "system", "info", "registered_count", value_num="registered_nodes"))
    return found


def rate_findings(commands: DataFrame, data: DataFrame) -> DataFrame:
    """Audit rows of the minutes with too many commands or data messages."""
    return _audit(commands, "window_end", "security", "error", "command_rate", value_num="commands").unionByName(
        _audit(data, "window_end", "security", "warning", "data_rate", value_num="messages"))


def audit_log(frames: MonitorFrames, check_start, check_end, min_level: str = "info",
              command_limit: int = 10, data_limit: int = 1000,
              min_uptime_minutes: int = 5, max_age_minutes: int = 60) -> DataFrame:
    """All monitor findings with channel, level and rule, at ``min_level`` or above."""
    if min_level not in LEVELS:
        raise ValueError(f"min_level must be one of {LEVELS}, not {min_level!r}")
    msgs, sessions = frames.messages, stage(frames.sessions(), frames.spark, "sessions")
    found = (message_findings(frames)
             .unionByName(registry_findings(frames.spark, msgs, sessions, [(check_start, check_end)],
                                            min_uptime_minutes, max_age_minutes, frames.bucket_seconds))
             .unionByName(rate_findings(lifecycle.command_rate_alerts(msgs, command_limit),
                                        lifecycle.data_rate_alerts(msgs, data_limit))))
    return found.where(F.col("level").isin(*LEVELS[LEVELS.index(min_level):]))


def write_audit(audit: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the audit table partitioned by channel and UTC day of ``ts``."""
    (audit.withColumn("day", utc_day(F.col("ts")))
     .repartition("channel", "day", F.hour("ts")).sortWithinPartitions("channel", "day", "ts")
     .write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("channel", "day").parquet(path))


def audit_counts_daily(audit: DataFrame) -> DataFrame:
    """Findings and distinct nodes per (day, channel, level, rule)."""
    return (audit.groupBy(utc_day(F.col("ts")).alias("day"), "channel", "level", "rule")
            .agg(F.count(F.lit(1)).alias("findings"), F.countDistinct("node_id").alias("nodes")))


def node_health_summary(frames: MonitorFrames) -> DataFrame:
    """Per node: traffic, lifecycle and monitor finding counts over the input."""
    msgs = frames.messages.where(F.col("node_id") != "")
    t = F.col("msg_type")
    base = msgs.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(t == "NBIRTH", 1)).alias("births"),
        F.count(F.when(t == "NDEATH", 1)).alias("deaths"),
        F.count(F.when(t.isin(*rules.PARSED_TYPES) & ~F.col("parse_ok"), 1)).alias("parse_failures"),
        F.min("recv_ts").alias("first_ts"), F.max("recv_ts").alias("last_ts"))
    sessions = stage(frames.sessions(), frames.spark, "sessions")
    unexpected = (lifecycle.node_deaths(sessions).where(F.col("unexpected"))
                  .groupBy("node_id").agg(F.count(F.lit(1)).alias("unexpected_deaths")))
    unregistered = (lifecycle.unregistered_data(frames.messages, sessions, frames.bucket_seconds)
                    .groupBy("node_id").agg(F.count(F.lit(1)).alias("unregistered_data")))
    alerts = metric_findings(frames.metrics, ALERT_RULES).groupBy("node_id").agg(F.count("*").alias("alerts"))
    out = (base.join(unexpected, "node_id", "left").join(unregistered, "node_id", "left")
           .join(alerts, "node_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "node_id", "messages", "births", "deaths",
        F.coalesce("unexpected_deaths", zero).alias("unexpected_deaths"),
        F.coalesce("unregistered_data", zero).alias("unregistered_data"),
        "parse_failures",
        F.coalesce("alerts", zero).alias("alerts"),
        "first_ts", "last_ts")
