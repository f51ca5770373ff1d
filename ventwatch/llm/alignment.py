"""Align the tokens of two vocabularies over a corpus and count which ids go together.

Both tokenizers cut the same bytes, a space and the text.  Tokens whose byte ranges
overlap are linked; places where both end a token cut a document into groups.  A pair of
ids counts once per document that links it.

The first pass aligns all documents and keeps each one's distinct pairs.  Distinct pairs
of the corpus get a minimal perfect hash: shards of them are hashed in separate tasks,
level by level, each key at the first level where no other one of its shard meets it.
Counts are then dense vectors indexed by that hash, summed along a tree; the key stored
at an index tells whether a pair is really the one counted there.  The second pass
aligns the documents again and looks up the counts.  At most ``KEYS_AT_ONCE`` pairs are
sent to the executors together; where the corpus has more, further passes add theirs.

Texts that are null, empty, or that a tokenizer does not give back byte by byte (one may
normalise some characters) have no tokens and zero counts.  Special tokens' names in a
text are plain text.  Every row gives one output row and counts as a document, repeated
rows and null ids included.  Other columns are not read.  No documents give no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwatch.llm.links import checkpointed
from ventwatch.llm.packing import byte_bpe, default_vocabulary

#: Pairs hashed by one task, and pairs whose counts (some 13 bytes each) are sent together.
SHARD_KEYS = 200_000
KEYS_AT_ONCE = 8_000_000
#: Partial count vectors summed by one task.
BRANCHES = 16
PAIRS_AT_ONCE = 1 << 20
#: Documents whose pairs are looked up together.
TEXTS_AT_ONCE = 64
MIX = np.uint64(0x9E3779B97F4A7C15)
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def default_pieces() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Alignment(NamedTuple):
    """Token ids of one text, the group of each token, and the linked id pairs as keys."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    keys: np.ndarray


class Aligner:
    """Two tokenizers over the same bytes."""

    def __init__(self, ranks: str, pieces: str):
        self.a, self.b = byte_bpe(ranks), sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.n_a, self.n_b = self.a.n_vocab, self.b.vocab_size()
        if self.n_a * self.n_b >= 1 << 31:
            raise ValueError("vocabularies too large for 32-bit pair keys")
        self.lengths_a = np.zeros(self.n_a, np.int64)
        for token in self.a.token_byte_values():
            self.lengths_a[self.a.encode_single_token(token)] = len(token)
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.n_b) for piece in [self.b.id_to_piece(i)]]
        self.lengths_b = np.array([*map(len, self.bytes_b)])
        self.names = [f"{i}{after}" for after in ",|;" for i in range(max(self.n_a, self.n_b))]

    def align(self, text: str | None) -> Alignment | None:
        """The alignment of a text, or None if it has no tokens."""
        if not text:
            return None
        whole = f" {text}"
        data = whole.encode()
        a, b = np.array(self.a.encode_ordinary(whole), np.int64), np.array(self.b.encode(text), np.int64)
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        if not len(b) or ends_a[-1] != len(data) or b"".join(map(self.bytes_b.__getitem__, b.tolist())) != data:
            return None
        every = np.union1d(ends_a, ends_b)  # each overlap of two tokens ends at one of these
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        keys = a[np.searchsorted(ends_a, every)] * self.n_b + b[np.searchsorted(ends_b, every)]
        return Alignment(a, b, np.searchsorted(both, ends_a), np.searchsorted(both, ends_b), keys)

    def groups_text(self, found: Alignment) -> str:
        """The groups in order, as ``a1,a2|b1;a3|b2,b3``."""
        place = np.concatenate([2 * found.group_a, 2 * found.group_b + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([found.a, found.b])[order]
        after = np.where(place[1:] == place[:-1], 0, np.where(place[:-1] % 2 == 0, 1, 2))
        codes = ids + np.append(after, 2) * max(self.n_a, self.n_b)
        return "".join(map(self.names.__getitem__, codes.tolist()))[:-1]


@lru_cache(maxsize=1)
def aligner(ranks: str, pieces: str) -> Aligner:
    return Aligner(ranks, pieces)


def _slots(keys: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    mixed = (keys.astype(np.uint64) + np.uint64(level + 1) * MIX) * MIX
    mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
    return ((mixed ^ (mixed >> np.uint64(32))) % sizes.astype(np.uint64)).astype(np.int64)


def hash_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bits of a minimal perfect hash of distinct keys: at each level, slots that one key alone meets."""
    levels = []
    while len(keys):
        size = np.array(-(-2 * len(keys) // 64) * 64)
        slots = _slots(keys, len(levels), size)
        alone = np.bincount(slots, minlength=int(size)) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        keys = keys[~alone[slots]]
    return levels


class PairHash:
    """The minimal perfect hash of several shards of keys, with the keys and their counts."""

    def __init__(self, shards: pd.DataFrame, n_shards: int):
        """``shards`` has ``shard``, ``sizes`` (words per level), ``words``, ``keys`` and perhaps ``counts``."""
        depth = max(map(len, shards["sizes"]), default=0)
        self.sizes, self.bases = np.zeros((depth, n_shards), np.int64), np.zeros((depth, n_shards), np.int64)
        self.n_shards, base = n_shards, 0
        for shard, sizes in zip(shards["shard"], shards["sizes"]):
            for level, words in enumerate(sizes):
                self.sizes[level, shard], self.bases[level, shard] = 64 * words, base
                base += 64 * words
        self.words = np.concatenate([np.frombuffer(words, np.uint64) for words in shards["words"]] or [np.empty(0, np.uint64)])
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        self.keys = np.concatenate([np.frombuffer(keys, np.int32) for keys in shards["keys"]] or [np.empty(0, np.int32)])
        self.counts = np.concatenate([np.frombuffer(counts, np.int64) for counts in shards["counts"]]) \
            if "counts" in shards and len(shards) else None

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number among those hashed, or -1 for others."""
        found = np.full(len(keys), -1, np.int64)
        left, shard = np.arange(len(keys)), keys % self.n_shards
        for level in range(len(self.sizes)):
            size = self.sizes[level][shard[left]]
            left, size = left[size > 0], size[size > 0]
            at = self.bases[level][shard[left]] + _slots(keys[left], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.before[at >> 6] + below)[hit]
            left = left[~hit]
        real = (found >= 0) & (self.keys[found] == keys) if len(self.keys) else np.zeros(len(keys), bool)
        return np.where(real, found, -1)


def document_pairs(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """``pairs``: the distinct linked id pairs of every document that has tokens."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(ranks, pieces).align
        for batch in batches:
            found = [np.unique(x.keys).astype(np.int32) for text in batch.column(0) if (x := align(text.as_py()))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["pairs"])

    return docs.select("text").mapInArrow(of, "pairs array<int>")


def _flat(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The pairs of all documents, a bounded number at a time but for single documents."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), 256):
            held.append(batch.column(0).slice(start, 256).flatten().to_numpy())
            size += len(held[-1])
            if size >= PAIRS_AT_ONCE:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def hashed_pairs(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Shards of the minimal perfect hash of all distinct pairs, and their number."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _flat(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(part))], ["pair"])

    every = checkpointed(pairs.mapInArrow(distinct, "pair int").distinct())
    n_shards = every.count() // SHARD_KEYS + 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys, shard = group["pair"].to_numpy(), int(group["shard"].iloc[0])
        levels = hash_levels(keys)
        words = b"".join(level.tobytes() for level in levels)
        one = pd.DataFrame({"shard": [0], "sizes": [[len(level) for level in levels]], "words": [words], "keys": [b""]})
        unverified = PairHash(one, 1)
        unverified.keys = None
        return one.assign(shard=shard, keys=[keys[np.argsort(_ranks(unverified, keys))].tobytes()])

    shards = every.withColumn("shard", F.col("pair") % n_shards).groupBy("shard").applyInPandas(
        build, "shard int, sizes array<int>, words binary, keys binary")
    return checkpointed(shards), n_shards


def _ranks(hashed: PairHash, keys: np.ndarray) -> np.ndarray:
    """Numbers of keys that are all among those hashed, in one shard."""
    ranks, left = np.empty(len(keys), np.int64), np.arange(len(keys))
    for level in range(len(hashed.sizes)):
        at = hashed.bases[level, 0] + _slots(keys[left], level, hashed.sizes[level, 0])
        word, bit = hashed.words[at >> 6], (at & 63).astype(np.uint64)
        hit = (word >> bit) & np.uint64(1) == 1
        ranks[left[hit]] = (hashed.before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1))))[hit]
        left = left[~hit]
    return ranks


def counted_shards(pairs: DataFrame, shards: pd.DataFrame, n_shards: int) -> DataFrame:
    """``shard`` and ``counts``: in how many documents each of its pairs is linked, in hash order."""
    shared = pairs.sparkSession.sparkContext.broadcast(PairHash(shards, n_shards))
    bounds = np.cumsum([0, *(len(keys) // 4 for keys in shards["keys"])])
    names = shards["shard"].tolist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(bounds[-1], np.int64)
        for part in _flat(batches):
            index = shared.value.index(part)
            total += np.bincount(index[index >= 0], minlength=len(total))
        for shard, start, stop in zip(names, bounds, bounds[1:]):
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([total[start:stop].tobytes()])],
                                             ["shard", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(len(group["counts"].iloc[0]) // 8, np.int64)
        for counts in group["counts"]:
            total += np.frombuffer(counts, np.int64)
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "counts": [total.tobytes()]})

    schema = "shard int, counts binary"
    parts = pairs.mapInArrow(count, schema).withColumn("branch", F.spark_partition_id() % BRANCHES)
    return parts.groupBy("shard", "branch").applyInPandas(add, schema).groupBy("shard").applyInPandas(add, schema)


def aligned(docs: DataFrame, ranks: str | None = None, pieces: str | None = None,
            keys_at_once: int = KEYS_AT_ONCE) -> DataFrame:
    """How the tokens of every document align, and how common its pairs are in the corpus.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``,
    ``n_best`` (links whose pair counts no less than any other of its first id) and
    ``count_sum`` (the counts of all links).
    """
    ranks, pieces, context = ranks or default_vocabulary(), pieces or default_pieces(), docs.sparkSession.sparkContext
    pairs = checkpointed(document_pairs(docs, ranks, pieces))
    shards, n_shards = hashed_pairs(pairs)
    together = max(1, keys_at_once // SHARD_KEYS)  # shards hold about as many keys each
    passes = []
    for first in range(0, n_shards, together):
        some = shards.where(F.col("shard").between(first, first + together - 1))
        counts = counted_shards(pairs, some.orderBy("shard").toPandas(), n_shards)
        passes.append(checkpointed(some.join(counts, "shard")))

    n_b = sentencepiece.SentencePieceProcessor(model_file=pieces).vocab_size()
    best = np.zeros(byte_bpe(ranks).n_vocab, np.int64)

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                yield pd.DataFrame({"a": np.frombuffer(keys, np.int32) // n_b, "most": np.frombuffer(counts, np.int64)}
                                   ).groupby("a", as_index=False).max()

    for some in passes:  # one row per id of the first vocabulary at most
        most = some.select("keys", "counts").mapInPandas(highest, "a int, most long").groupBy("a").agg(
            F.max("most").alias("most")).toPandas()
        best[most["a"]] = np.maximum(best[most["a"]], most["most"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    for number, some in enumerate(passes):
        counts = context.broadcast((PairHash(some.orderBy("shard").toPandas(), n_shards), best))
        last = number == len(passes) - 1
        rows = _looked_up(rows, counts, ranks, pieces, number == 0, last)
        rows = rows if last else checkpointed(rows)
    return rows


def _looked_up(rows: DataFrame, shared, ranks: str, pieces: str, first: bool, last: bool) -> DataFrame:
    """Align the ``text`` of all rows and add the counts of the shared pairs."""
    names = ["doc_id", *([] if last else ["text"]), *([*COUNTS, "groups_sha256"] if last else []), "n_best", "count_sum"]
    kinds = {"text": pa.string(), "groups_sha256": pa.string()}

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(ranks, pieces)
        hashed, best = shared.value
        for whole, start in ((batch, start) for batch in batches for start in range(0, len(batch), TEXTS_AT_ONCE)):
            batch = whole.slice(start, TEXTS_AT_ONCE)
            out = {name: [] for name in names}
            out["doc_id"] = batch.column("doc_id").to_pylist()
            before = [(0, 0)] * len(batch) if first else zip(*(batch.column(c).to_pylist() for c in ("n_best", "count_sum")))
            texts = batch.column("text").to_pylist()
            alignments = [own.align(text) for text in texts]
            keys = np.concatenate([np.empty(0, np.int64), *(found.keys for found in alignments if found)])
            index = hashed.index(keys)
            counts = np.where(index >= 0, hashed.counts[index], 0) if len(hashed.keys) else np.zeros(len(keys), np.int64)
            is_best, at = (index >= 0) & (counts == best[keys // own.n_b]), 0
            for text, found, (n_best, count_sum) in zip(texts, alignments, before):
                if found:
                    here = slice(at, at := at + len(found.keys))
                    n_best += int(is_best[here].sum())
                    count_sum += int(counts[here].sum())
                if last:
                    sizes = (len(found.a), len(found.b), int(found.group_a[-1]) + 1, len(found.keys)) if found else (0,) * 4
                    for name, size in zip(COUNTS, sizes):
                        out[name].append(size)
                    out["groups_sha256"].append(sha256(own.groups_text(found).encode()).hexdigest() if found else "")
                else:
                    out["text"].append(text)
                out["n_best"].append(n_best)
                out["count_sum"].append(count_sum)
            yield pa.RecordBatch.from_arrays([pa.array(out[name], kinds.get(name, pa.int64())) for name in names], names)

    return rows.mapInArrow(of, ", ".join(f"{name} {'string' if name in kinds else 'long'}" for name in names))
