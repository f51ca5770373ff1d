"""What single devices send: silences, and metrics that no birth announced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventwatch.functions.timecols import whole_minutes
from ventwatch.operators import ingest, lifecycle

HOUR_US = 60 * lifecycle.MINUTE_US


def device_outages(routed: DataFrame, last_micros: int, max_silence_minutes: int = 60) -> DataFrame:
    """Silences of devices that last more than ``max_silence_minutes`` whole minutes.

    ``last_micros`` is the latest arrival of any message; a device silent since its last
    message until then has an outage without an end.

    Two messages in one slot of ``max_silence_minutes`` + 1 minutes are never an outage
    apart.  So each task first reduces its messages to the first and last of every device
    and slot, and only these are shuffled and put in order, however busy a device is.
    """
    slot = F.floor(F.unix_micros("recv_ts") / ((max_silence_minutes + 1) * lifecycle.MINUTE_US))
    place = F.struct("recv_ts", "msg_id")
    active = (routed.where("msg_type = 'DDATA' and node_id != '' and device_id != ''")
              .groupBy("node_id", "device_id", slot.alias("slot"))
              .agg(F.min(place).alias("first"), F.max(place).alias("last")))
    in_order = Window.partitionBy("node_id", "device_id").orderBy("slot")
    silences = active.withColumn("end_ts", F.lead("first").over(in_order)["recv_ts"])
    minutes = whole_minutes(F.col("last.recv_ts"), F.coalesce("end_ts", F.timestamp_micros(F.lit(last_micros))))
    return (silences.select(F.col("last.msg_id").alias("last_msg_id"), "node_id", "device_id",
                            F.col("last.recv_ts").alias("start_ts"), "end_ts", minutes.alias("minutes"))
            .where(F.col("minutes") > max_silence_minutes))


def undeclared_metrics(decoded: DataFrame) -> DataFrame:
    """Metric names that devices send although their node's latest birth did not announce them.

    ``decoded`` holds distinct NBIRTH and DDATA messages.  A birth holds from its arrival to
    the node's next one that parses.  Readings meet it by node and hour, so that a busy node
    is spread over its hours, and are counted by name and birth before names are compared.
    """
    births = decoded.where("msg_type = 'NBIRTH' and parse_ok")
    announced = ingest.explode_metrics(births).select(F.col("msg_id").alias("birth"), "metric_name").distinct()
    readings = (ingest.explode_metrics(decoded.where("msg_type = 'DDATA' and node_id != ''"))
                .select("node_id", "metric_name", "recv_ts", "msg_id", _hour("recv_ts").alias("hour")))
    last_hour = readings.groupBy("node_id").agg(F.max("hour").alias("last_hour"))
    terms = (lifecycle.node_sessions(births).join(last_hour, "node_id").where(_hour("birth_ts") <= F.col("last_hour"))
             .select("node_id", F.col("birth_msg_id").alias("birth"), F.struct("birth_ts", "birth_msg_id").alias("since"),
                     F.when(F.col("end_ts").isNotNull(), F.struct("end_ts", "end_msg_id")).alias("until"),
                     F.explode(F.sequence(_hour("birth_ts"), F.least(_hour("end_ts"), "last_hour"))).alias("hour")))
    when = F.struct("recv_ts", "msg_id")
    in_force = [readings["node_id"] == terms["node_id"], readings["hour"] == terms["hour"],
                when > F.col("since"), F.col("until").isNull() | (when < F.col("until"))]
    counted = (readings.join(terms, in_force, "left").groupBy(readings["node_id"], "metric_name", "birth")
               .agg(F.count("*").alias("n"), F.min("recv_ts").alias("first"), F.max("recv_ts").alias("last")))
    known = announced.withColumn("known", F.lit(True))
    new = F.col("known").isNull()
    return (counted.join(known, ["birth", "metric_name"], "left").groupBy("node_id", "metric_name")
            .agg(F.sum(F.when(new, F.col("n")).otherwise(0)).alias("undeclared"), F.sum("n").alias("readings"),
                 F.min(F.when(new, F.col("first"))).alias("first_ts"), F.max(F.when(new, F.col("last"))).alias("last_ts"))
            .where("undeclared > 0"))


def _hour(ts: str):
    return F.floor(F.unix_micros(ts) / HOUR_US)
