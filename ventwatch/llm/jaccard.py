"""Jaccard join of documents by their word n-grams, filtered under several orders at once.

A document is the set of its runs of ``SHINGLE`` words; with fewer words, its whole
sequence is the only member.  Similar sets share one of their first members, whatever
order all members are put in.  Orders go by hash, so the first ``PREFIX`` are enough: two
sets of similarity 0.8 have none of them in common with a chance of 0.2 to that power,
below one in a hundred billion.  One order lets many unlike pairs through, say documents
that quote the same passage, so a pair is a candidate only if it shares first members
under each of three orders.  Candidates are verified on their whole sets, and distributed
union-find turns links into groups.

Documents with equal sets are one class from the start, so copies cost no pairs.  Members
that more than ``CROWD`` classes have among their first do not bring pairs together:
these members go last in the first order, and the next ones count instead.  Only classes
made up of such members need them.  They are large families of near copies for the most
part, so each is first compared with its neighbours in the other orders.  Those still in
different groups are then put in an order by rarity and meet in their rarest members.

Words are lower-cased in A-Z alone.  Null and wordless texts have no shingles and no
links.  Every row gives one output row, repeated rows and null ids included; a group
whose ids are all null has a null component.  Other columns are not read.  No documents
give no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventwatch.llm.links import checkpointed, connected_components, rarest_pairs
from ventwatch.operators.common import bounded_broadcast

WORD = re.compile(rb"[^\x20\x09-\x0d]+")
SHINGLE = 5
PERCENT = 80
PREFIX = 16
#: So many more first members are kept, to stand in for common ones.
SPARE = 32
CROWD = 8
NEXT = 2

#: Odd factors: multiplying by one of them puts all 64-bit numbers in another order.
ORDERS = (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MIX = 0xD6E8FEB86659FD93
SETS = "doc_id long, n long, low long, high long, first array<long>, second array<long>, third array<long>"
SET_KEY = ["n", "low", "high"]


def shingle_set(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """The distinct hashes of a text's word shingles, in ascending order."""
    words = WORD.findall((text or "").encode().lower())  # bytes.lower() changes A-Z alone
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    run = min(shingle, len(words))
    total = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):
        total = (total ^ codes[i:i + len(total)]) * np.uint64(MIX)
        total ^= total >> np.uint64(32)
    return np.unique(total)


def _smallest(values: np.ndarray, count: int) -> np.ndarray:
    return np.sort(np.partition(values, count)[:count] if len(values) > count else values).view(np.int64)


def _digest(found: np.ndarray) -> list[int]:
    """128 bits that tell sets apart, as two signed numbers."""
    digest = xxhash.xxh3_128_intdigest(found.tobytes())
    return np.array([digest & (1 << 64) - 1, digest >> 64], np.uint64).view(np.int64).tolist()


def document_sets(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Size, 128-bit digest and first members under each order of every document's set."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SETS.split(", ")]
        kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 3
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingle_set(text.as_py(), shingle)
                rows.append((doc_id, len(found), *_digest(found), *(
                    _smallest(found * np.uint64(order), PREFIX + (0 if i else SPARE)) for i, order in enumerate(ORDERS))))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                list(zip(*rows)) or [()] * len(names), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, SETS)


def _like_sized(n: Column, m: Column, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def class_texts(docs: DataFrame, classes: DataFrame, chosen: DataFrame, shingle: int) -> DataFrame:
    """``class`` and ``text`` of the ``chosen`` classes: that of any document with the id and digest."""
    wanted = checkpointed(classes.join(chosen.distinct(), "class").select("class", "doc_id", "low"))
    found = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(
        bounded_broadcast(wanted), F.col("id").eqNullSafe(F.col("doc_id"))).select("class", "text", "low")

    def own_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine = [_digest(shingle_set(text.as_py(), shingle))[0] == low
                    for text, low in zip(batch.column("text"), batch.column("low").to_pylist())]
            yield batch.select(["class", "text"]).filter(pa.array(mine, pa.bool_()))

    texts = checkpointed(found)
    if texts.count() > wanted.count():  # rows share an id, so the digest tells whose text it is
        texts = checkpointed(texts.mapInArrow(own_text, "class long, text string").dropDuplicates(["class"]))
    return texts.select("class", "text")


def similar_classes(docs: DataFrame, classes: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``pairs`` of classes (``a``, ``b``) whose whole sets are similar.

    Pairs that share no first member under the second or third order are left out before
    any text is read.
    """
    firsts = [classes.select(F.col("class").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("n", "second", "third")])
              for end in "ab"]
    kept = checkpointed(pairs.join(firsts[0], "a").join(firsts[1], "b")
                        .where(_like_sized(F.col("n_a"), F.col("n_b"), percent)
                               & F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b"))
                        .select("a", "b"))
    texts = class_texts(docs, classes, kept.select(F.explode(F.array("a", "b")).alias("class")), shingle)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for one, other in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = shingle_set(one.as_py(), shingle), shingle_set(other.as_py(), shingle)
                common = len(np.intersect1d(x, y, assume_unique=True))
                links.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    return (kept.join(texts.select(F.col("class").alias("a"), F.col("text").alias("of_a")), "a")
            .join(texts.select(F.col("class").alias("b"), F.col("text").alias("of_b")), "b")
            .mapInArrow(verify, "a long, b long"))


def whole_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """``class`` and each ``member`` of its set."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column("class").to_pylist(), batch.column("text")):
                found = shingle_set(text.as_py(), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), name)), pa.array(found)], ["key", "member"])

    return texts.mapInArrow(of, "key long, member long")


def class_groups(docs: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all classes that have a similar one."""
    members = checkpointed(classes.where("n > 0").select("class", F.posexplode("first").alias("place", "member")))
    often = members.groupBy("member").agg(F.count("*").alias("classes")).where("classes > 1")
    shared = checkpointed(members.join(often, "member"))
    crowded = F.col("classes") > CROWD
    passed = shared.where(crowded).groupBy("class").agg(F.count("*").alias("passed"))
    rows = checkpointed(shared.join(passed, "class", "left").fillna(0, ["passed"]))

    few = rows.where(~crowded & (F.col("place") < PREFIX + F.col("passed"))).select("member", "class")
    pairs = (few.alias("x").join(few.alias("y"), "member").where("x.class < y.class")
             .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")))

    # classes with few other members left, in the order of their other first members
    dense = checkpointed(rows.where(crowded & (F.col("place") < PREFIX)).join(
        classes.select("class", F.size("first").alias("kept"), F.get("second", F.lit(0)).alias("one"),
                       F.get("third", F.lit(0)).alias("two")), "class")
        .where(F.col("kept") - F.col("passed") < 2 * PREFIX).select("member", "class", "one", "two"))
    order = Window.partitionBy("member").orderBy("one", "two", "class")
    others = F.array(F.first("class").over(order), *[F.lead("class", i).over(order) for i in range(1, NEXT + 1)])
    near = (dense.select("class", others.alias("others")).select("class", F.explode("others").alias("other"))
            .where("class != other").select(*_pair("class", "other")))
    groups = checkpointed(connected_components(
        similar_classes(docs, classes, checkpointed(pairs.unionAll(near).distinct()), shingle, percent)))

    named = dense.join(groups, F.col("class") == F.col("node"), "left").select(
        "member", "class", F.coalesce("component", "class").alias("group"))
    mixed = named.groupBy("member").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    apart = checkpointed(named.join(mixed, "member").select(F.col("class").alias("key"), "group").distinct()
                         .join(classes.select(F.col("class").alias("key"), "n"), "key"))
    texts = class_texts(docs, classes, apart.select(F.col("key").alias("class")), shingle)
    left = rarest_pairs(checkpointed(whole_sets(texts, shingle).join(apart, "key")), percent / 100)
    return connected_components(groups.unionAll(similar_classes(docs, classes, checkpointed(left), shingle, percent)))


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents link when their sets have ``percent`` in a hundred or more of all their
    shingles in common.
    """
    sets = checkpointed(document_sets(docs, shingle))
    classes = checkpointed(sets.where("n > 0").groupBy(*SET_KEY).agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("first", "second", "third")])
        .select(F.monotonically_increasing_id().alias("class"), "*"))
    groups = checkpointed(class_groups(docs, classes, shingle, percent))
    grouped = checkpointed(classes.join(groups, F.col("class") == F.col("node"), "left")
                           .select(*SET_KEY, "doc_id", F.coalesce("component", "class").alias("group")))
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(smallest, "group").select(*SET_KEY, "component_id")
    linked = sets.where("n > 0").select("doc_id", *SET_KEY).join(found, SET_KEY)
    return linked.select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionAll(
        sets.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id")))
