"""Links between similar sets, distributed union-find, and the checkpoints that cut lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventwatch.operators.common import bounded_broadcast
from ventwatch.session import ensure_checkpoint_dir, shuffles_removed

#: So many values that several sets share (some 20 bytes each) are sent to every executor.
BROADCAST_VALUES = 1_000_000


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint()  # a query of its own, as the files of ``df`` may be read again


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest value reachable from each value that has a link.

    ``links`` has two columns of one orderable type; direction, repeated links,
    links to oneself and nulls do not matter.  Returns ``node`` and
    ``component``; a value whose only link is to itself does not appear.

    Large-star and small-star steps alternate until every node hangs on its
    smallest one.  Neighbour lists are never gathered: each step takes minima
    (combined before the shuffle) and joins them back, so a node with very many
    links is spread like any other skewed join key.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = checkpointed(links.where(a != b)
                         .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                         .distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen:
            break
        seen = state
        edges = checkpointed(_small_star(_large_star(edges)))
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest one around it."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where("v > u").join(smallest, "u")
            .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of these."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    return (edges.join(smallest, "hi")
            .select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
                    F.col("m").alias("lo")).distinct())


def common_values(rows: DataFrame, column: str, count: str) -> DataFrame:
    """The values that ``column`` has in several rows, with their ``count``.

    Up to ``BROADCAST_VALUES`` of them are sent to every executor, so that a join with
    them does not shuffle the rows.
    """
    return bounded_broadcast(checkpointed(rows.groupBy(column).agg(F.count("*").alias(count)).where(F.col(count) > 1)),
                             BROADCAST_VALUES)


def rarest_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of sets in different groups that may be similar, without missing any.

    ``members`` has a row for each member of each set: the set's ``key``, its ``group``
    and size ``n``, and the ``member``.  All members are put in one order, rarest first.
    The first one that two similar sets share comes early in both: enough must follow it.
    So members that most sets have bring only those together that have little else.
    """
    often = common_values(members, "member", "sets")
    each = Window.partitionBy("key")
    # members of one set only come first in it, so that just the others need to travel to find their place
    placed = members.join(often, "member").select("member", "key", "group", "n", (
        F.col("n") + F.row_number().over(each.orderBy("sets", "member")) - F.count("*").over(each)).alias("place"))
    rare = checkpointed(placed.where(F.col("place") <= F.col("n") - _share_of(F.col("n"), similarity) + 1))
    n, m = F.col("x.n"), F.col("y.n")
    common = _share_of(n + m, similarity / (1 + similarity))
    apart = ((F.col("x.member") == F.col("y.member")) & (F.col("x.group") < F.col("y.group"))
             & (F.least(n, m) >= similarity * F.greatest(n, m))
             & (1 + F.least(n - F.col("x.place"), m - F.col("y.place")) >= common))
    return (rare.alias("x").join(rare.alias("y"), apart)
            .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct())


def _share_of(size: Column, share: float) -> Column:
    """The smallest whole number that is at least this share of ``size``."""
    return F.ceil(size * share - 1e-9)
