"""Payload decoding on Spark's variant type, entirely JVM-side.

A payload is ``{timestamp, seq, metrics: [{name, timestamp, dataType, value}]}``
as JSON text.  ``try_parse_json`` parses it once into a variant; the helpers
here then classify JSON kinds with ``schema_of_variant`` (a string field
cannot tell ``25.5`` from ``"25.5"``) and pull typed values with
``try_variant_get``, so one bad message never fails a job.

``try_parse_json`` ignores text after the first complete value, so
:func:`strict_object` parses the payload as the first item of an array whose
second one is a number that the payload cannot contain.  Text that follows the
object, or a bracket too many, keeps that number from being the second item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00 and 9999-12-31T23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def strict_object(payload: Column) -> Column:
    """Variant of ``payload`` when it is exactly one JSON object, else null."""
    end = F.xxhash64(payload)  # no text holds its own hash
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), end.cast("string"), F.lit("]")))
    whole = F.filter(F.array(pair), lambda v: F.try_variant_get(v, "$[1]", "bigint") == end)  # parses once
    return F.when(payload.rlike(r"^[ \t\n\r]*\{"), F.try_variant_get(F.get(whole, 0), "$[0]", "variant"))


def field(v: Column, name: str) -> Column:
    """Top-level field of an object variant, as a variant (null when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_integer(x: Column) -> Column:
    """The value as bigint when it is a JSON integer in signed 64-bit range."""
    return F.when(F.schema_of_variant(x) == "BIGINT", F.try_variant_get(x, "$", "bigint"))


def epoch_to_timestamp(value: Column, time_unit: str = "s") -> Column:
    """Epoch seconds (or milliseconds) to a timestamp, null outside years 1-9999."""
    if time_unit == "s":
        lo, hi, conv = MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS, F.timestamp_seconds
    elif time_unit == "ms":
        lo, hi, conv = MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000 + 999, F.timestamp_millis
    else:
        raise ValueError(f"time_unit must be 's' or 'ms', not {time_unit!r}")
    return F.when(value.between(lo, hi), conv(value))


#: The fields of a metric before their JSON kinds are known; null when absent or in an item that is no object.
RAW_METRICS = "array<struct<name variant, dataType variant, timestamp variant, value variant>>"


def _looked_up(item: str, pos: str) -> dict[str, str]:
    """SQL of a raw metric's position and fields, and the variant schemas of these."""
    return {"_pos": pos, "_n": f"{item}.name", "_d": f"{item}.dataType", "_v": f"{item}.value",
            "_ns": f"schema_of_variant({item}.name)", "_ds": f"schema_of_variant({item}.dataType)",
            "_ts": f"schema_of_variant({item}.timestamp)", "_vs": f"schema_of_variant({item}.value)"}


def _classified(x: str) -> dict[str, str]:
    """The same with the value's JSON kind in place of its schema."""
    kind = (f"CASE WHEN {x}_v IS NULL OR {x}_vs = 'VOID' THEN 'null' WHEN {x}_vs = 'BOOLEAN' THEN 'bool' "
            f"WHEN {x}_vs = 'BIGINT' THEN 'int' WHEN {x}_vs = 'DOUBLE' OR {x}_vs LIKE 'DECIMAL%' THEN 'float' "
            f"WHEN {x}_vs = 'STRING' THEN 'string' ELSE 'other' END")
    return {name: f"{x}{name}" for name in ("_pos", "_n", "_ns", "_d", "_ds", "_ts", "_v")} | {"_k": kind}


def _typed(y: str) -> dict[str, str]:
    """SQL of a typed metric's fields."""
    value_text = (
        f"CASE {y}_k WHEN 'bool' THEN CAST(variant_get({y}_v, '$', 'boolean') AS STRING) "
        f"WHEN 'string' THEN variant_get({y}_v, '$', 'string') "
        f"WHEN 'int' THEN CAST(variant_get({y}_v, '$', 'bigint') AS STRING) "
        f"WHEN 'float' THEN format_string('%f', try_variant_get({y}_v, '$', 'double')) "
        "ELSE 'unknown_type' END")
    issue = (
        f"CASE WHEN NOT coalesce({y}_ns = 'STRING', false) THEN 'metric name missing or not a string' "
        f"WHEN NOT coalesce({y}_ts = 'BIGINT', false) THEN 'metric timestamp missing or not an integer' "
        f"WHEN NOT coalesce({y}_ds = 'STRING', false) THEN 'metric dataType missing or not a string' "
        f"WHEN {y}_k NOT IN ('bool', 'int', 'float', 'string') THEN 'metric value missing or not a scalar' "
        "END")
    return {
        "pos": f"{y}_pos",
        "metric_name": f"CASE WHEN {y}_ns = 'STRING' THEN variant_get({y}_n, '$', 'string') ELSE '' END",
        "data_type": f"CASE WHEN {y}_ds = 'STRING' THEN variant_get({y}_d, '$', 'string') END",
        "value_kind": f"{y}_k",
        "value_text": value_text,
        "value_double": f"CASE WHEN {y}_k IN ('int', 'float') THEN try_variant_get({y}_v, '$', 'double') END",
        "value_long": f"CASE WHEN {y}_k = 'int' THEN variant_get({y}_v, '$', 'bigint') END",
        "value_bool": f"CASE WHEN {y}_k = 'bool' THEN variant_get({y}_v, '$', 'boolean') END",
        "issue": issue,
    }


def typed_metrics_sql(arr: str) -> str:
    """SQL turning ``metrics`` of type :data:`RAW_METRICS` into an array of typed structs.

    Each element keeps its position, name (empty when not a string), dataType
    (null when not a string), the value's JSON kind, its text rendering, its
    numeric and boolean forms, and ``issue`` (null when the element passes
    strict validation).  The work is staged so that each field is looked up
    and classified once per element: the passes take the variant schemas of the
    four fields, derive the value kind and build the typed struct.
    """
    def struct(fields: dict[str, str]) -> str:
        return "named_struct(" + ", ".join(f"'{name}', {sql}" for name, sql in fields.items()) + ")"

    return (f"transform(transform(transform({arr}, (e, i) -> {struct(_looked_up('e', 'i'))}), "
            f"x -> {struct(_classified('x.'))}), y -> {struct(_typed('y.'))})")


def typed_metric_rows(rows: DataFrame, item: str, pos: str) -> DataFrame:
    """``rows`` of single raw metrics with the fields of :func:`typed_metrics_sql` as columns.

    Spark compiles column expressions but interprets those inside ``transform``, so this is
    several times faster where nothing needs a message's metrics together.
    """
    others = [c for c in rows.columns if c not in (item, pos)]
    for fields in (_looked_up(item, pos), _classified(""), _typed("")):
        rows = rows.select(*others, *[F.expr(sql).alias(name) for name, sql in fields.items()])
    return rows
