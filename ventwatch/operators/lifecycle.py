"""Node lifecycle and fleet rates from message history.

The node registry (births and deaths) and the per-minute rate counters are
computed from the whole input with windows and interval joins, in
(recv_ts, msg_id) arrival order.  Node ids are the only key; the group is
ignored.

A single node may send a large share of all messages, so no job partitions
by node alone over raw rows.  Order-dependent steps partition by
(node_id, time bucket) and carry state across buckets through a small
per-(node, bucket) summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ventwatch.functions.timecols import UTC, as_utc, ts_literal, whole_minutes

LIFECYCLE_TYPES = ("NBIRTH", "NDEATH")
DEFAULT_BUCKET_SECONDS = 3600
MINUTE_US = 60_000_000


def _bucket(ts_col: str, seconds: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / (seconds * 1_000_000)).cast("bigint")


def _after(ts_a, id_a, ts_b, id_b):
    """(ts_a, id_a) strictly later than (ts_b, id_b)."""
    return (ts_a > ts_b) | ((ts_a == ts_b) & (id_a > id_b))


def lifecycle_events(routed: DataFrame) -> DataFrame:
    """NBIRTH and NDEATH messages with a node id, whatever their payload."""
    return (routed.where(F.col("msg_type").isin(*LIFECYCLE_TYPES) & (F.col("node_id") != ""))
            .select("node_id", "recv_ts", "msg_id", "msg_type")
            .dropDuplicates(["msg_id"]))


def node_sessions(routed: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per NBIRTH: the session it opens and how it ended.

    A session ends at the node's next lifecycle message: another birth
    (``rebirth``) or a death (``death``); it stays open (nulls) otherwise.
    The next message is found with ``lead`` inside each (node, bucket) and,
    for the last event of a bucket, from the first event of the node's next
    non-empty bucket.
    """
    ev = lifecycle_events(routed).withColumn("b", _bucket("recv_ts", bucket_seconds))
    rec = F.struct("recv_ts", "msg_id", "msg_type")
    w = Window.partitionBy("node_id", "b").orderBy("recv_ts", "msg_id")
    with_next = ev.withColumn("nxt", F.lead(rec).over(w))
    firsts = ev.groupBy("node_id", "b").agg(F.min(rec).alias("first"))
    wb = Window.partitionBy("node_id").orderBy("b")
    next_first = firsts.select("node_id", "b", F.lead("first").over(wb).alias("next_first"))
    births = (with_next.where(F.col("msg_type") == "NBIRTH")
              .join(next_first, ["node_id", "b"], "left")
              .withColumn("end", F.coalesce("nxt", "next_first")))
    return births.select(
        F.col("msg_id").alias("birth_msg_id"), "node_id",
        F.col("recv_ts").alias("birth_ts"),
        F.col("end.recv_ts").alias("end_ts"),
        F.col("end.msg_id").alias("end_msg_id"),
        F.when(F.col("end.msg_type") == "NBIRTH", F.lit("rebirth"))
        .when(F.col("end.msg_type") == "NDEATH", F.lit("death")).alias("end_reason"),
    )


def registered_nodes(sessions: DataFrame) -> DataFrame:
    """The registry after all input: each node's open session, if any."""
    return (sessions.where(F.col("end_ts").isNull())
            .select("node_id", "birth_ts", "birth_msg_id"))


def node_deaths(sessions: DataFrame, min_uptime_minutes: int = 5) -> DataFrame:
    """Deaths that close a session, with whole minutes of uptime."""
    uptime = whole_minutes(F.col("birth_ts"), F.col("end_ts"))
    return (sessions.where(F.col("end_reason") == "death")
            .select(F.col("end_msg_id").alias("death_msg_id"), "node_id",
                    F.col("end_ts").alias("death_ts"), "birth_msg_id", "birth_ts",
                    uptime.alias("uptime_minutes"))
            .withColumn("unexpected", F.col("uptime_minutes") < min_uptime_minutes))


def unregistered_data(routed: DataFrame, sessions: DataFrame,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """NDATA messages from nodes with no open session at that moment.

    An interval anti-join: sessions are expanded to the time buckets they
    cover, and each NDATA row is matched on (node_id, bucket) against the
    sessions that contain it.  Open sessions extend to the node's last data
    bucket.  The equi-join keys keep a busy node's rows spread over buckets,
    and adaptive execution splits any bucket that is still skewed.
    """
    data = (routed.where(F.col("msg_type") == "NDATA")
            .select("msg_id", "recv_ts", "node_id", "topic")
            .dropDuplicates(["msg_id"])
            .withColumn("b", _bucket("recv_ts", bucket_seconds)))
    last_bucket = data.groupBy("node_id").agg(F.max("b").alias("last_b"))
    s = (sessions.withColumn("b0", _bucket("birth_ts", bucket_seconds))
         .withColumn("b1_closed", _bucket("end_ts", bucket_seconds))
         .join(last_bucket, "node_id", "left")
         .withColumn("b1", F.coalesce("b1_closed", "last_b", "b0"))
         .where(F.col("b1") >= F.col("b0"))
         .select("node_id", "birth_ts", "birth_msg_id", "end_ts", "end_msg_id",
                 F.explode(F.sequence("b0", "b1")).alias("b")))
    inside = (_after(F.col("d.recv_ts"), F.col("d.msg_id"), F.col("s.birth_ts"), F.col("s.birth_msg_id"))
              & (F.col("s.end_ts").isNull()
                 | _after(F.col("s.end_ts"), F.col("s.end_msg_id"), F.col("d.recv_ts"), F.col("d.msg_id"))))
    cond = [F.col("d.node_id") == F.col("s.node_id"), F.col("d.b") == F.col("s.b"), inside]
    return (data.alias("d").join(s.alias("s"), cond, "left_anti")
            .select("msg_id", "recv_ts", "node_id", "topic"))


def stale_nodes(sessions: DataFrame, start, end, max_age_minutes: int = 60) -> DataFrame:
    """At each whole-minute check in [start, end], nodes whose birth is too old.

    A session is open at check c when birth_ts < c and (no end or end_ts >= c);
    it is stale when the whole minutes from birth to c exceed
    ``max_age_minutes``.  Each session is expanded only over the checks where
    it is stale, so the work is proportional to the output.
    """
    start_c, end_c = ts_literal(start), ts_literal(end)
    birth_us = F.unix_micros(F.col("birth_ts"))
    stale_from_us = birth_us + (max_age_minutes + 1) * MINUTE_US
    first_us = F.greatest(F.ceil(stale_from_us / MINUTE_US) * MINUTE_US, F.unix_micros(start_c))
    last_end_us = F.floor(F.unix_micros(F.col("end_ts")) / MINUTE_US) * MINUTE_US
    last_us = F.least(F.coalesce(last_end_us, F.unix_micros(end_c)), F.unix_micros(end_c))
    grid = (sessions.select("node_id", "birth_ts", first_us.alias("f"), last_us.alias("l"))
            .where(F.col("f") <= F.col("l")))
    checks = grid.select("node_id", "birth_ts",
                         F.explode(F.sequence(F.col("f"), F.col("l"), F.lit(MINUTE_US))).alias("c_us"))
    check_ts = F.timestamp_micros(F.col("c_us"))
    return checks.select(check_ts.alias("check_ts"), "node_id", "birth_ts",
                         whole_minutes(F.col("birth_ts"), check_ts).alias("age_minutes"))


def check_range(messages: DataFrame) -> DataFrame:
    """First and last minute check over whole UTC days of arrival, and their number.

    One row; none without messages.  The last check is the midnight after the latest
    arrival, so every message arrives before it.
    """
    day = 86_400_000_000
    start, end = (F.floor(F.unix_micros(f("recv_ts")) / day) * day for f in (F.min, F.max))
    return (messages.agg((start + MINUTE_US).alias("first"), (end + day).alias("last")).where("first is not null")
            .select(F.timestamp_micros("first").alias("first_check"), F.timestamp_micros("last").alias("last_check"),
                    ((F.col("last") - F.col("first")) / MINUTE_US + 1).cast("long").alias("checks")))


def checks_of(messages: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """First and last check of :func:`check_range`; without messages the last comes first, so there are none."""
    row = check_range(messages).select(F.unix_micros("first_check"), F.unix_micros("last_check")).first()
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    first, last = row or (MINUTE_US, 0)
    return epoch + dt.timedelta(microseconds=first), epoch + dt.timedelta(microseconds=last)


def check_ticks(spark: SparkSession, start, end) -> DataFrame:
    """Every whole UTC minute from ``start`` to ``end`` inclusive, as check_ts."""
    s_us = int(as_utc(start).timestamp()) * 1_000_000
    e_us = int(as_utc(end).timestamp()) * 1_000_000
    s_us = -(-s_us // MINUTE_US) * MINUTE_US
    n = max(0, (e_us - s_us) // MINUTE_US + 1)
    return spark.range(n).select(F.timestamp_micros(F.lit(s_us) + F.col("id") * MINUTE_US)
                                 .alias("check_ts"))


def registered_node_counts(spark: SparkSession, sessions: DataFrame, start, end) -> DataFrame:
    """Registered nodes at each whole-minute check in [start, end], zeros included.

    Each session adds +1 at the first check after its birth and -1 at the
    first check after its end; deltas are summed per check (partial
    aggregation), joined to the check grid and accumulated.  The running sum
    sees one row per check, so its single ordered partition is bounded by the
    length of the check range, not by the data.
    """
    ticks = check_ticks(spark, start, end)
    start_us = F.unix_micros(ts_literal(start))
    open_us = F.greatest((F.floor(F.unix_micros(F.col("birth_ts")) / MINUTE_US) + 1) * MINUTE_US,
                         F.ceil(start_us / MINUTE_US) * MINUTE_US)
    close_us = (F.floor(F.unix_micros(F.col("end_ts")) / MINUTE_US) + 1) * MINUTE_US
    spans = (sessions.select(open_us.alias("o"), close_us.alias("c"))
             .where(F.col("c").isNull() | (F.col("c") > F.col("o"))))
    deltas = (spans.select(F.explode(F.array(
        F.struct(F.col("o").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("c").alias("t"), F.lit(-1).alias("d")))).alias("x"))
        .where(F.col("x.t").isNotNull())
        .groupBy(F.col("x.t").alias("t")).agg(F.sum("x.d").alias("delta")))
    # Deltas before the first check fold into it.
    first_us = F.ceil(start_us / MINUTE_US) * MINUTE_US
    deltas = (deltas.withColumn("t", F.greatest(F.col("t"), first_us))
              .groupBy("t").agg(F.sum("delta").alias("delta")))
    w = Window.orderBy("check_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ticks.join(deltas.withColumn("check_ts", F.timestamp_micros("t")).drop("t"),
                       "check_ts", "left")
            .select("check_ts",
                    F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w).cast("bigint")
                    .alias("registered_nodes")))


def _rate_alerts(routed: DataFrame, types, limit: int, window: str, count_name: str) -> DataFrame:
    rows = (routed.where(F.col("msg_type").isin(*types))
            .select("msg_id", "recv_ts").dropDuplicates(["msg_id"]))
    return (rows.groupBy(F.window("recv_ts", window).alias("w"))
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > limit)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    count_name))


def command_rate_alerts(routed: DataFrame, limit: int = 10, window: str = "1 minute") -> DataFrame:
    """Minutes with more than ``limit`` NCMD and DCMD messages fleet-wide."""
    return _rate_alerts(routed, ("NCMD", "DCMD"), limit, window, "commands")


def data_rate_alerts(routed: DataFrame, limit: int = 1000, window: str = "1 minute") -> DataFrame:
    """Minutes with more than ``limit`` NDATA and DDATA messages fleet-wide."""
    return _rate_alerts(routed, ("NDATA", "DDATA"), limit, window, "messages")


__all__ = [
    "check_range", "check_ticks", "checks_of", "command_rate_alerts", "data_rate_alerts", "lifecycle_events",
    "node_deaths", "node_sessions", "registered_node_counts", "registered_nodes", "stale_nodes",
    "unregistered_data",
]


def node_uptime_daily(sessions: DataFrame, last_micros: int) -> DataFrame:
    """Registered seconds, births and deaths per node and UTC day.

    Open sessions last until ``last_micros``, and every day from a node's first
    birth to that time has a row.
    """
    day = 86_400_000_000
    birth = F.unix_micros("birth_ts")
    spans = sessions.select("node_id", "end_reason", birth.alias("start"),
                            F.coalesce(F.unix_micros("end_ts"), F.lit(last_micros)).alias("end"))
    start_day, end_day = F.floor(F.col("start") / day), F.floor(F.col("end") / day)
    parts = (spans.select("*", F.explode(F.sequence(start_day, end_day)).alias("n"))
             .select("node_id", "n",
                     (F.least("end", (F.col("n") + 1) * day) - F.greatest("start", F.col("n") * day)).alias("micros"),
                     (F.col("n") == start_day).cast("long").alias("births"),
                     ((F.col("n") == end_day) & (F.coalesce("end_reason", F.lit("")) == "death"))
                     .cast("long").alias("deaths")))
    none = F.lit(0).cast("long")
    grid = (spans.groupBy("node_id").agg(F.min(start_day).alias("first"))
            .select("node_id", F.explode(F.sequence("first", F.lit(last_micros // day))).alias("n"))
            .select("node_id", "n", none.alias("micros"), none.alias("births"), none.alias("deaths")))
    return parts.unionByName(grid).groupBy("node_id", "n").agg(
        F.sum("micros").alias("micros"), F.sum("births").alias("births"), F.sum("deaths").alias("deaths")).select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("n").cast("int")).alias("day"), "node_id",
        (F.col("micros") / 1e6).alias("registered_seconds"), "births", "deaths")
