"""Best-fit packing of tokenized documents into training sequences.

Documents become pieces of at most ``max_tokens`` tokens.  Full pieces are
sequences of their own.  The others are dealt evenly into groups of about
``GROUP_PIECES`` and each group is packed by itself, longest piece first: a
sequence has a residual capacity for tokens, for documents and for attention cost
(the sum of squared lengths), and a piece goes to the sequence that fits it best
among those with room in every dimension.

Null texts are empty; an empty document is its end token alone.  Repeated rows,
repeated ids and null ids are packed row by row.  Nothing is dropped or shortened.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwatch.llm.links import checkpointed

#: The split pattern that belongs to the byte-level BPE vocabulary.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces packed together: enough that partly filled sequences hardly count.
GROUP_PIECES = 10_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file; special strings in texts are ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def default_vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenized_pieces(docs: DataFrame, max_tokens: int = 1024, end_id: int = 2,
                     vocabulary: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``end_id`` follows each document's tokens.  All pieces but a longer document's
    first hold ``max_tokens``.  ``with_ids`` adds the token ids as ``ids``.
    """
    path = vocabulary or default_vocabulary()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(path).encode_ordinary
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                first = (len(ids) - 1) % max_tokens + 1
                starts = [0, *range(first, len(ids), max_tokens)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    part = ids[start:stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part.tobytes()),
                                 *([part.astype(np.int32)] if with_ids else [])))
            columns = list(zip(*rows)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, fields.values())],
                list(fields))

    fields = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
              "ids_crc32": pa.int64()} | ({"ids": pa.list_(pa.int32())} if with_ids else {})
    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, schema)


def best_fit(lengths: np.ndarray, max_tokens: int, max_docs: int, max_cost: int,
             measure: str = "dot") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece of at most ``max_tokens`` tokens.

    Demands and residuals are vectors of tokens, documents and attention cost, each
    as a share of its capacity.  ``dot`` takes the sequence whose residual has the
    smallest dot product with the demand; ``norm`` the one whose residual is
    shortest after the piece is placed.  Dimensions weigh as much as the pieces ask
    of them in total, so the scarcest decides.  Ties go to the oldest sequence.
    """
    limits = np.array([max_tokens, max_docs, max_cost], float)
    demands = np.stack([lengths, np.ones_like(lengths), lengths.astype(float) ** 2], 1) / limits
    if len(demands) and demands.max() > 1:
        raise ValueError("a piece is larger than a sequence may be")
    weights = demands.sum(0) / max(demands.sum(), 1e-12)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rest, numbers, made = np.ones((64, 3)), np.zeros(64, np.int64), 0
    is_open = 0
    smallest = demands.min(0) if len(demands) else None
    for i in np.argsort(-lengths, kind="stable"):
        demand = demands[i]
        left = rest[:is_open]
        fits = np.flatnonzero((left >= demand - 1e-9).all(1))
        if len(fits):
            near = left[fits] if measure == "dot" else (left[fits] - demand) ** 2
            at = fits[np.argmin(near @ (weights * demand if measure == "dot" else weights))]
        else:
            if is_open == len(rest):
                rest, numbers = np.concatenate([rest, rest]), np.concatenate([numbers, numbers])
            at, is_open = is_open, is_open + 1
            rest[at], numbers[at], made = 1.0, made, made + 1
        bins[i], offsets[i] = numbers[at], round((1 - rest[at, 0]) * max_tokens)
        rest[at] -= demand
        if (rest[at] < smallest - 1e-9).any():  # no piece fits any more
            rest[at:is_open - 1] = rest[at + 1:is_open].copy()
            numbers[at:is_open - 1] = numbers[at + 1:is_open].copy()
            is_open -= 1
    return bins, offsets


def pack(pieces: DataFrame, max_tokens: int = 1024, max_docs: int | None = None,
         max_cost: int | None = None, measure: str = "dot") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each piece lies.

    Left out, ``max_docs`` and ``max_cost`` are what ``max_tokens`` allows anyway.
    """
    docs_limit, cost_limit = max_docs or max_tokens, max_cost or max_tokens ** 2
    kept = checkpointed(pieces).withColumn("row", F.monotonically_increasing_id())
    alone = F.col("length") == max_tokens
    groups = max(1, -(-kept.where(~alone).count() // GROUP_PIECES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        bins, offsets = best_fit(group["length"].to_numpy(), max_tokens, docs_limit, cost_limit,
                                 measure)
        # full pieces take their row numbers, which stay below 1 << 62
        ids = (1 << 62) + (int(group["group"].iloc[0]) << 32) + bins
        return group.drop(columns=["group"]).assign(sequence_id=ids, offset=offsets)

    schema = kept.select("*", F.lit(0).cast("long").alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset")).schema
    packed = (kept.where(~alone).withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
              .groupBy("group").applyInPandas(place, schema))
    full = kept.where(alone).select("*", F.col("row").alias("sequence_id"),
                                    F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full).drop("row")
