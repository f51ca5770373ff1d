"""Draw documents that resemble a target: importance resampling on hashed n-grams.

Texts are bags of word n-grams, hashed into ``BUCKETS`` buckets.  A bucket's gain is the
log of its share in the target over its share in the corpus, both smoothed by one; a
document's weight is the sum of its features' gains.  With Gumbel noise from the
document's id added, the highest scores are a sample without replacement in which
likelier documents come more often, and the same one on every run.

The cutoff is selected exactly, without sorting the corpus: each partition takes the
median of the keys it still holds, and the median of these medians, weighted by how many
keys each partition holds, splits all keys so that a quarter of them or more falls away
each time.  Only the winners are sorted, by Spark.

Words are lower-cased in A-Z alone.  Null and wordless texts have no features and weight
0.  Every row gives one output row, repeated rows and null ids included; in a tie null
ids come last, and rows with equal ids in the order they are stored.  Other columns are
not read.  No documents give no rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventwatch.llm.links import checkpointed

WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
BUCKETS = 10_000
LONGEST = 3
SEED = 42
#: Words hashed at once: bounds the memory that a long text takes.
CHUNK = 1 << 16
FIELDS = ["doc_id", "n_words", "n_features", "weight", "score"]


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())  # bytes.lower() changes A-Z alone


def bucket_parts(words: list[bytes]) -> Iterator[np.ndarray]:
    """The buckets of all runs of 1 to ``LONGEST`` words, a bounded number at a time."""
    for start in range(0, len(words), CHUNK):
        found = []
        for at in range(start, min(start + CHUNK, len(words))):
            code = zlib.crc32(words[at])
            found.append(code)
            for word in words[at + 1:at + LONGEST]:  # a longer run's checksum goes on from the shorter one's
                code = zlib.crc32(word, zlib.crc32(b" ", code))
                found.append(code)
        yield np.array(found, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts (a ``text`` column) fall into each bucket."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for buckets in bucket_parts(words_of(text.as_py())):
                    seen += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in (texts.select("text").mapInArrow(of, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):  # one row per bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket says for the target, in thousandths."""
    corpus, target = corpus.astype(float), target.astype(float)
    odds = ((target + 1) * (corpus.sum() + BUCKETS)) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """A standard Gumbel variable in thousandths, fixed by the id."""
    code = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return int(np.floor(-1000 * np.log(-np.log((code + 0.5) / 4294967296))))


def weighted(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, n, weight = words_of(text.as_py()), 0, 0
                for buckets in bucket_parts(words):
                    n, weight = n + len(buckets), weight + int(gains[buckets].sum())
                rows.append((doc_id, len(words), n, weight, weight + noise(doc_id, seed)))
            columns = list(zip(*rows)) or [()] * len(FIELDS)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], FIELDS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        of, ", ".join(f"{name} long" for name in FIELDS))


def nth_key(keys: DataFrame, n: int) -> tuple | None:
    """The ``n``-th smallest value of the column ``key``, from 1; None if there are fewer.

    ``key`` is a struct of numbers without nulls.  Each pass over ``keys`` sends one
    median per partition to the driver.
    """
    fields = keys.schema["key"].dataType.names
    low = high = None  # the key looked for lies between them, both left out

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[column.to_numpy(zero_copy_only=False) for column in batch.column(0).flatten()] for batch in batches]
        columns = [np.concatenate(column) for column in zip(*held)]
        if columns and len(columns[0]):
            middle = _median(columns)
            yield pa.RecordBatch.from_arrays(
                [pa.array([value]) for value in (len(columns[0]), *middle)], ["held", *fields])

    schema = ", ".join(["held long", *[f"{name} long" for name in fields]])
    while True:
        left = keys.select("key")
        if low:
            left = left.where(F.col("key") > _literal(low, fields))
        if high:
            left = left.where(F.col("key") < _literal(high, fields))
        parts = sorted((tuple(row)[1:], row["held"]) for row in left.mapInArrow(medians, schema).collect())
        half, pivot = sum(held for _, held in parts) / 2, None
        if not parts:
            return None
        for pivot, held in parts:
            half -= held
            if half <= 0:
                break
        at = _literal(pivot, fields)
        below, equal = left.agg(F.count_if(F.col("key") < at), F.count_if(F.col("key") == at)).first()
        if below < n <= below + equal:
            return pivot
        if n <= below:
            high = pivot
        else:
            low, n = pivot, n - below - equal


def _median(columns: list[np.ndarray]) -> list[int]:
    """The middle one of rows in the order of their columns, without sorting them all."""
    at, left, middle = (len(columns[0]) - 1) // 2, np.arange(len(columns[0])), []
    for column in columns:
        values = column[left]
        value = np.partition(values, at)[at]
        at -= int((values < value).sum())
        left = left[values == value]
        middle.append(int(value))
    return middle


def _literal(key: tuple, fields: list[str]):
    return F.struct(*[F.lit(value).cast("long").alias(name) for name, value in zip(fields, key)])


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
             seed: int = SEED) -> DataFrame:
    """All documents with ``weight`` and ``score``, and the ``rank`` of those drawn.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Of the documents with
    ``min_words`` words or more, ``percent`` in a hundred are drawn, rounded down.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = checkpointed(weighted(docs, gains, seed)).withColumn("row", F.monotonically_increasing_id())
    key = F.struct((-F.col("score")).alias("minus"), F.col("doc_id").isNull().cast("long").alias("last"),
                   F.coalesce("doc_id", F.lit(0)).alias("id"), "row")
    able = scored.where(F.col("n_words") >= min_words).select("row", key.alias("key"))
    wanted = able.count() * percent // 100
    if not wanted:
        return scored.drop("row").withColumn("rank", F.lit(None).cast("long"))
    winners = able.where(F.col("key") <= _literal(nth_key(able, wanted), ["minus", "last", "id", "row"]))
    ranked = _numbered(winners)
    return scored.join(ranked, "row", "left").drop("row")


def _numbered(winners: DataFrame) -> DataFrame:
    """``row`` and ``rank`` by ``key``, from 1: sorted by ranges, each counted before it is numbered."""
    ranges = checkpointed(winners.repartitionByRange("key").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    return ranges.join(F.broadcast(starts), "part").select("row", (F.col("start") + place).alias("rank"))
