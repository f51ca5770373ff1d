"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

Two 64-bit fingerprints that differ in at most ``max_distance`` bits agree on all
but ``max_distance`` of the blocks they are cut into.  Fingerprints are joined on
every choice of that many blocks, and the Hamming distance of each pair is
verified.  Where very many fingerprints share their blocks, comparing all pairs
would not scale: each emits the codes within half the distance instead, and two
of them are close exactly when they share such a code.

Texts: null and wordless texts have fingerprint 0 and link like any other.  Every
input row gives one output row, repeated rows and null ids included; a group whose
ids are all null has a null component.  Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ventwatch.llm.links import checkpointed, connected_components

WORD = re.compile(rb"[^\x20\x09-\x0d]+")
BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at once: bounds the memory a long text takes.
CHUNK = 1 << 15
#: Fingerprints that share a bucket are compared pair by pair up to this many.
CROWD = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number."""
    words = WORD.findall((text or "").encode().lower())  # bytes.lower() changes A-Z alone
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        codes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), HASH_SEED)
                          for i in range(start, min(total, start + CHUNK))], ">u8")
        ones += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``code`` (the fingerprint as a signed long) of every document."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())],
                                             ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, code long")


def block_masks(max_distance: int, n_blocks: int) -> list[int]:
    """Bit masks of every choice of blocks that close fingerprints may share."""
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, n_blocks - max_distance)]


def close_links(codes: DataFrame, max_distance: int = 2, n_blocks: int = 5,
                crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``code`` values within ``max_distance`` bits.

    ``codes`` holds distinct values.  Every link is a verified pair; pairs in
    crowded buckets may be linked through a third fingerprint close to both.
    """
    if max_distance % 2 or not 0 < max_distance < n_blocks:
        raise ValueError("max_distance: an even number of bits below n_blocks")
    keys = codes.select("code", F.posexplode(F.array(
        *[F.col("code").bitwiseAND(F.lit(mask)) for mask in block_masks(max_distance, n_blocks)]
    )).alias("choice", "block"))
    shared = keys.groupBy("choice", "block").agg(F.count("*").alias("n")).where("n > 1")
    members = checkpointed(keys.join(shared, ["choice", "block"]))

    few = members.where(F.col("n") <= crowd)
    pairs = (few.select("choice", "block", F.col("code").alias("a"))
             .join(few.select("choice", "block", F.col("code").alias("b")), ["choice", "block"])
             .where((F.col("a") > F.col("b")) & (_distance("a", "b") <= max_distance))
             .select("a", "b"))

    flips = [_signed(sum(1 << bit for bit in bits))
             for n in range(max_distance // 2 + 1) for bits in combinations(range(BITS), n)]
    around = (members.where(F.col("n") > crowd).select("code").distinct()
              .select("code", F.explode(F.array(*[F.lit(flip) for flip in flips])).alias("flip"))
              .select("code", F.col("code").bitwiseXOR(F.col("flip")).alias("near")))
    centres = around.groupBy("near").agg(F.min("code").alias("b"), F.count("*").alias("n"))
    through = (around.join(centres.where("n > 1"), "near")
               .where((F.col("code") != F.col("b")) & (_distance("code", "b") <= max_distance))
               .select(F.col("code").alias("a"), "b"))
    return pairs.unionAll(through).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``code`` and ``component_id``, the smallest id of its near copies.

    Near copies are documents joined by a chain of fingerprints of which each
    differs from the next in ``max_distance`` bits or fewer.
    """
    coded = checkpointed(fingerprints(docs, shingle))
    distinct = coded.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_links(distinct.select("code"), max_distance))
    classes = checkpointed(
        distinct.join(groups, distinct["code"] == groups["node"], "left")
        .select("code", "first_id", F.coalesce("component", "code").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (coded.join(classes.join(smallest, "component").select("code", "component_id"), "code")
            .select("doc_id", "code", "component_id"))


def hex_code(code: str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(code), 16, "0"))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value
