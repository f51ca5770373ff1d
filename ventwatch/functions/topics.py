"""Topic routing: split ``spBv1.0/{group}/{type}/{node}[/{device}]`` topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message types, tested in this order; the first whose "/TYPE/" occurs in the
# topic wins.
MESSAGE_TYPES = ("NBIRTH", "DDATA", "NDATA", "NDEATH", "NCMD", "DCMD")
UNKNOWN = "UNKNOWN"


def message_type(topic: Column) -> Column:
    """The first known ``/TYPE/`` found anywhere in the topic, else UNKNOWN."""
    expr = None
    for name in MESSAGE_TYPES:
        cond = topic.contains(f"/{name}/")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN))


def topic_ids(topic: Column) -> dict[str, Column]:
    """group_id, node_id and device_id; empty strings below four levels.

    One trailing ``/`` does not count as a level.
    """
    levels = F.split(topic, "/", -1)
    deep = F.size(levels) >= F.when(topic.endswith("/"), 5).otherwise(4)
    return {name: F.when(deep, F.coalesce(F.get(levels, at), F.lit(""))).otherwise(F.lit(""))
            for name, at in (("group_id", 1), ("node_id", 3), ("device_id", 4))}


def type_prefilter(topic: Column, types) -> Column:
    """Cheap test that a topic may be of one of ``types`` (used before routing)."""
    cond = None
    for name in types:
        c = topic.contains(f"/{name}/")
        cond = c if cond is None else (cond | c)
    return cond
