"""Stateless monitoring rules over the lenient decode.

Every rule is a narrow filter over routed or exploded messages, so it runs
unchanged on batch and streaming input.  Name tests are case-sensitive and
numeric tests look only at JSON numbers, never at ``dataType``.  Repeated
deliveries are dropped on the rule's own (narrow) output key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ventwatch.functions import payload

# Name fragments the rules look for (case-sensitive).
BIRTH_CONTROL_NAMES = ("Emergency_stop", "Reboot", "Rebirth")
HARDWARE_NAME = "Hardware"
NODE_TEMPERATURE_NAME = "Temperature"
CO2_NAME = "CO2"
ALARMS_NAME = "Alarms"
DEVICE_TEMPERATURE_NAME = "temperature"
CRITICAL_COMMAND_NAMES = ("Emergency_stop", "Reboot", "shutdown")

# Message types each rule reads.
PARSED_TYPES = ("NBIRTH", "NDATA", "DDATA", "NCMD")
COMMAND_TYPES = ("NCMD", "DCMD")


def _contains_any(col: Column, parts) -> Column:
    cond = None
    for p in parts:
        c = col.contains(p)
        cond = c if cond is None else (cond | c)
    return cond


def _distinct(df: DataFrame, keys: list[str], dedup: bool) -> DataFrame:
    """Drop repeated deliveries on the output key (skipped for distinct input)."""
    return df.dropDuplicates(keys) if dedup else df


def truncated(number: Column) -> Column:
    """A double without its fraction, whatever its size."""
    return number - number % 1


def alarm_is_active() -> Column:
    """Whether a numeric metric, truncated toward zero, is not 0."""
    return F.coalesce(alarm_code() != 0, F.abs("value_double") >= 1)


def alarm_code() -> Column:
    """A metric's number truncated toward zero; null beyond 64 bits.

    Integers are used exactly; other numbers are truncated from their double value.
    """
    return F.when(F.col("value_kind") == "int", F.col("value_long")).otherwise(
        F.col("value_double").try_cast("bigint"))


def metric_conditions(low: float = -10.0, high: float = 60.0, co2_limit: float = 5000.0) -> dict[str, Column]:
    """When each rule about single metrics fires, by the rule's name."""
    kind, name, value = F.col("msg_type"), F.col("metric_name"), F.col("value_double")
    number = F.col("value_kind").isin("int", "float")
    outside = number & ((value < low) | (value > high))
    return {
        "birth_control": (kind == "NBIRTH") & _contains_any(name, BIRTH_CONTROL_NAMES),
        "hardware": (kind == "NBIRTH") & name.contains(HARDWARE_NAME),
        "node_temperature": (kind == "NDATA") & name.contains(NODE_TEMPERATURE_NAME) & outside,
        "co2": (kind == "NDATA") & name.contains(CO2_NAME) & number & (value > co2_limit),
        "alarm_code": (kind == "NDATA") & name.contains(ALARMS_NAME) & number & alarm_is_active(),
        "device_temperature": (kind == "DDATA") & (name == DEVICE_TEMPERATURE_NAME) & outside,
        "critical_command": (kind == "NCMD") & _contains_any(name, CRITICAL_COMMAND_NAMES),
    }


def _firing(metrics: DataFrame, condition: Column, dedup: bool, *columns) -> DataFrame:
    return (metrics.where(condition).select("msg_id", "pos", "recv_ts", "node_id", *columns)
            .transform(lambda d: _distinct(d, ["msg_id", "pos"], dedup)))


def birth_control_metrics(metrics: DataFrame, dedup: bool = True) -> DataFrame:
    """NBIRTH metrics naming emergency stop, reboot or rebirth (security, info)."""
    return _firing(metrics, metric_conditions()["birth_control"], dedup, "metric_name", "value_text")


def hardware_inventory(metrics: DataFrame, dedup: bool = True) -> DataFrame:
    """Hardware each node reports in its births (access, info)."""
    return _firing(metrics, metric_conditions()["hardware"], dedup, F.col("value_text").alias("hardware"))


def node_temperature_alerts(metrics: DataFrame, low: float = -10.0, high: float = 60.0, dedup: bool = True) -> DataFrame:
    """NDATA temperatures strictly outside [low, high] (security, warning)."""
    return _firing(metrics, metric_conditions(low, high)["node_temperature"], dedup, "metric_name",
                   F.col("value_double").alias("value_num"))


def co2_alerts(metrics: DataFrame, limit: float = 5000.0, dedup: bool = True) -> DataFrame:
    """NDATA CO2 readings strictly above ``limit`` (security, error)."""
    return _firing(metrics, metric_conditions(co2_limit=limit)["co2"], dedup, "metric_name",
                   F.col("value_double").alias("value_num"))


def alarm_code_alerts(metrics: DataFrame, dedup: bool = True) -> DataFrame:
    """NDATA alarm codes whose value truncated toward zero is not 0 (security, error)."""
    return _firing(metrics, metric_conditions()["alarm_code"], dedup, "metric_name", alarm_code().alias("alarm_code"))


def written_integer(number: Column) -> Column:
    """The text of a JSON number, truncated toward zero, as an exact decimal; null beyond 38 digits."""
    def part(group: int) -> Column:
        return F.regexp_extract(number, r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?$", group)

    digits = F.concat(part(2), part(3))
    significant = F.ltrim(digits, F.lit("0"))
    exponent = F.when(part(4) == "", 0).otherwise(part(4).try_cast("int")).cast("long")
    size = F.length(part(2)) + exponent - (F.length(digits) - F.length(significant))  # digits before the point
    whole = F.rpad(F.substring(significant, F.lit(1), size.cast("int")), size.cast("int"), F.lit("0"))
    return F.when(size <= 0, F.lit(0).cast("decimal(38,0)")).when(
        size <= 38, F.concat(part(1), whole).try_cast("decimal(38,0)"))


#: The next number of a JSON text outside its strings, and all that precedes it.
NEXT_NUMBER = r'''\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][-+0-9.eE]*)'''


def exact_alarm_codes(metrics: DataFrame) -> DataFrame:
    """Alarm codes of any size, with every digit that the payload writes.

    ``metrics`` are those of distinct messages and carry the ``payload`` they come from.  It is
    read again only for metrics that fire, as their decoded value may be a rounded double.  Its
    numbers are put in quotes first, so that the parser keeps them as they are written.
    """
    quoted = F.regexp_replace("payload", NEXT_NUMBER, '$1"$2"')
    element = F.get(F.from_json(quoted, "metrics array<string>")["metrics"], F.col("pos"))
    return (metrics.where(metric_conditions()["alarm_code"])
            .select("msg_id", "pos", "recv_ts", "node_id", "metric_name",
                    written_integer(F.from_json(element, "value string")["value"]).alias("alarm_code"),
                    F.col("value_double").alias("value_num")))


def device_temperature_alerts(metrics: DataFrame, low: float = -10.0, high: float = 60.0, dedup: bool = True) -> DataFrame:
    """DDATA metrics named exactly ``temperature`` outside the band (security, warning)."""
    return _firing(metrics, metric_conditions(low, high)["device_temperature"], dedup, "device_id",
                   F.col("value_double").alias("value_num"))


def command_audit(routed: DataFrame, dedup: bool = True) -> DataFrame:
    """Every NCMD and DCMD message, whatever its payload (security, warning)."""
    return (routed.where(F.col("msg_type").isin(*COMMAND_TYPES))
            .select("msg_id", "recv_ts", "msg_type", "node_id",
                    F.when(F.col("msg_type") == "NCMD", F.lit("")).otherwise(F.col("device_id"))
                    .alias("device_id"), "topic")
            .transform(lambda d: _distinct(d, ["msg_id"], dedup)))


def critical_commands(metrics: DataFrame, dedup: bool = True) -> DataFrame:
    """NCMD metrics naming emergency stop, reboot or shutdown (security, critical)."""
    return _firing(metrics, metric_conditions()["critical_command"], dedup, "metric_name", "value_text")


def parse_failures(decoded: DataFrame, dedup: bool = True) -> DataFrame:
    """NBIRTH, NDATA, DDATA and NCMD payloads that do not parse (security, error)."""
    return (decoded.where(F.col("msg_type").isin(*PARSED_TYPES) & ~F.col("parse_ok"))
            .select("msg_id", "recv_ts", "msg_type", "node_id", "topic")
            .transform(lambda d: _distinct(d, ["msg_id"], dedup)))


def message_audit(routed: DataFrame, dedup: bool = True) -> DataFrame:
    """Traffic trail: births (and their seq), data, deaths and unknown types.

    Only NBIRTH payloads are parsed (for their top-level ``seq``); the other
    types are read from their topic alone.
    """
    t = F.col("msg_type")
    birth = routed.where(t.isin("NBIRTH", "NDATA", "DDATA", "NDEATH", "UNKNOWN"))
    if "parse_ok" not in routed.columns:
        parsed = F.when(t == "NBIRTH", payload.strict_object(F.col("payload")))
        birth = birth.select("msg_id", "recv_ts", "msg_type", "node_id", "topic", parsed.alias("_v"))
        birth = birth.select("msg_id", "recv_ts", "msg_type", "node_id", "topic",
                             F.col("_v").isNotNull().alias("parse_ok"),
                             payload.json_integer(payload.field(F.col("_v"), "seq")).alias("seq"))

    def ev(name, channel, level, seq=None):
        return F.struct(F.lit(name).alias("event"), F.lit(channel).alias("channel"),
                        F.lit(level).alias("level"),
                        (seq if seq is not None else F.lit(None).cast("bigint")).alias("seq"))

    birth_seq = F.when(F.col("parse_ok") & F.col("seq").isNotNull(),
                       F.array(ev("birth", "sparkplug", "info"),
                               ev("birth_seq", "sparkplug", "info", F.col("seq")))) \
        .otherwise(F.array(ev("birth", "sparkplug", "info")))
    events = (F.when(t == "NBIRTH", birth_seq)
              .when(t.isin("NDATA", "DDATA"), F.array(ev("data", "access", "info")))
              .when(t == "NDEATH", F.array(ev("death", "sparkplug", "warning")))
              .when(t == "UNKNOWN", F.array(ev("unknown", "system", "warning"))))
    return (birth.select("msg_id", "recv_ts", "msg_type", "node_id", "topic", F.explode(events).alias("e"))
            .select("msg_id", F.col("e.event").alias("event"), "recv_ts", "msg_type", "node_id",
                    F.col("e.channel").alias("channel"), F.col("e.level").alias("level"),
                    F.col("e.seq").alias("seq"), "topic")
            .transform(lambda d: _distinct(d, ["msg_id", "event"], dedup)))
