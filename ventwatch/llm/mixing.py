"""Mix documents of several sources towards target weights.

Words are summed per source and the weights turned into a target for each, none
above ``cap`` times what the source holds.  A source's repetition rate is its
target over its size; each document is taken ``floor(rate)`` times, plus once more
if its hash-seeded coin falls below the fraction that is left.  Each source uses,
out of ``SEEDS`` coin seeds, the one whose words come closest to its target.

Null texts and texts without words have size 0.  Documents of a source without any
words are taken once.  A null source is a source of its own, ordered last.
Repeated rows share their coin.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventwatch.llm.links import checkpointed
from ventwatch.operators.common import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 16


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), volume: float = 1.5,
                cap: float = 2.0) -> DataFrame:
    """What to take of each source: ``source``, ``source_size``, ``target``, ``rate``, ``seed``.

    Sources in code-point order weigh ``weights``, repeating; together they share
    ``volume`` times all words, and what a source cannot take goes to the others.
    """
    sized = checkpointed(docs.select("source", _coin_base().alias("coin"), _size().alias("size")))
    ranked = _ranked(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("rank") % len(weights) + 1).cast("int"))
    sources = checkpointed(ranked.select("source", "source_size", weight.alias("weight")))
    level = _water_level(sources, volume, cap)
    target = F.least(F.col("weight") * level, cap * F.col("source_size"))
    rates = sources.select("source", "source_size", target.alias("target"), F.when(
        F.col("source_size") > 0, target / F.col("source_size")).otherwise(1.0).alias("rate"))

    taken = (_with_source(sized, rates).groupBy("source").agg(F.first("target").alias("target"), *[
        F.sum(F.col("size") * _copies(F.col("coin"), F.lit(seed))).alias(f"taken_{seed}")
        for seed in range(SEEDS)]))
    best = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{seed}") - F.col("target")), F.lit(seed).alias("seed"))
        for seed in range(SEEDS)]))["seed"]
    return checkpointed(_with_source(taken.select("source", best.alias("seed")), rates)
                        .select("source", "source_size", "target", "rate", "seed"))


def counted(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """How often ``plan`` takes each document.

    Returns ``doc`` (the document's own columns as one), ``doc_id``, ``source``,
    ``size`` (words), ``copies``, and the ``source_size`` and ``target`` of its source.
    """
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", _size().alias("size"),
                       _coin_base().alias("coin"))
    return (_with_source(rows, plan)
            .withColumn("copies", _copies(F.col("coin"), F.col("seed"))).drop("coin", "seed", "rate"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """Each document as often as the mix takes it, with the columns of ``docs``.

    ``options`` are those of :func:`mixing_plan`.
    """
    times = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return (counted(docs, mixing_plan(docs, **options))
            .select("doc", F.explode(times)).select("doc.*"))


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _coin_base() -> Column:
    return F.xxhash64("doc_id", "text")


def _copies(coin: Column, seed: Column) -> Column:
    """How often a document is taken at its source's ``rate``."""
    share = F.shiftrightunsigned(F.xxhash64(coin, seed), 11) / float(1 << 53)
    whole = F.floor("rate")
    return whole + (share < F.col("rate") - whole).cast("long")


def _with_source(df: DataFrame, by_source: DataFrame) -> DataFrame:
    """Join on ``source``, null included; many rows may have one source."""
    other = bounded_broadcast(by_source.withColumnRenamed("source", "_source"))
    return df.join(other, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _ranked(sources: DataFrame) -> DataFrame:
    """Add ``rank``, from 0 in code-point order with null last, without one task sorting all."""
    order = F.col("source").asc_nulls_last()
    parts = checkpointed(sources.repartitionByRange(order)).withColumn("part", F.spark_partition_id())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return parts.withColumn("place", place).join(starts, "part").select(
        "source", "source_size", (F.col("start") + F.col("place")).alias("rank"))


def _water_level(sources: DataFrame, volume: float, cap: float) -> float:
    """Words per unit of weight at which the targets sum to ``volume`` times all words.

    A source is full when its share passes ``cap`` times its size.  Each pass frees
    the excess of the full ones for the rest, which can only fill more of them.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        is_full = F.col("weight") * level >= cap * F.col("source_size")
        n, held, open_weight = sources.agg(
            F.count_if(is_full), F.sum(F.when(is_full, F.col("source_size"))),
            F.sum(F.when(~is_full, F.col("weight")))).first()
        if n == full or not open_weight:
            return level
        full, level = n, (volume * total - cap * (held or 0)) / open_weight
