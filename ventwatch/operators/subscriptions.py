"""Topic-filter matching as an equi-join.

A filter level ``+`` matches any one topic level; other levels match
byte for byte, and topic and filter need the same number of levels.  Rather
than testing every message against every filter, each filter is reduced to
its level count and wildcard mask.  Each message is expanded only to the
masks that exist for its level count (a tiny, broadcast table), its levels
under the mask are replaced by ``+``, and the masked topic is joined to the
filters on equality.  The work per message is bounded by the number of
distinct masks, whatever the number of filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwatch.operators.common import bounded_broadcast


def _levels(col: str):
    return F.split(F.col(col), "/", -1)


def filter_masks(subs: DataFrame) -> DataFrame:
    """Filters with their level count ``n`` and wildcard bit mask."""
    levels = _levels("topic_filter")
    mask = F.expr("aggregate(transform(split(topic_filter, '/', -1), "
                  "(lv, i) -> IF(lv = '+', shiftleft(CAST(1 AS BIGINT), i), CAST(0 AS BIGINT))), "
                  "CAST(0 AS BIGINT), (acc, x) -> acc + x)")
    return subs.select("filter_id", "topic_filter", F.size(levels).alias("n"), mask.alias("mask"))


def filter_subscriptions(messages: DataFrame, subs: DataFrame) -> DataFrame:
    """One row per (message, matching filter): msg_id, filter_id, topic."""
    filters = filter_masks(subs)
    masks = bounded_broadcast(filters.select("n", "mask").distinct())
    m = messages.select("msg_id", "topic", F.size(_levels("topic")).alias("n"))
    cand = m.join(masks, "n")
    masked = F.expr("array_join(transform(split(topic, '/', -1), "
                    "(lv, i) -> IF(((mask >> i) & 1) = 1, '+', lv)), '/')")
    keyed = cand.select("msg_id", "topic", "n", "mask", masked.alias("key"))
    f = bounded_broadcast(filters.select("n", "mask", F.col("topic_filter").alias("key"), "filter_id"))
    return keyed.join(f, ["n", "mask", "key"]).select("msg_id", "filter_id", "topic")
