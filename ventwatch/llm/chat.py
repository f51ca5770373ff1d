"""Chat conversations as token ids with a loss mask.

A turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``.  Its segments are encoded one
by one; the marks are reserved ids that no text can encode to, and the loss mask
follows from prefix sums over the segments' lengths: it covers what assistants say.
Control strings inside texts are escaped: every ``<`` + backslashes + ``|`` gets one
more backslash, which reading takes away again.

Null roles and texts are empty.  Turns are ordered by ``turn``, null first, ties by
role and text; repeated rows stay.  Each turn is a row of its own and digests are
built while the sorted rows stream by, so a conversation may be of any length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwatch.llm.packing import byte_bpe, default_vocabulary

START, END = "<|im_start|>", "<|im_end|>"
#: Ids after the vocabulary's own, of which the last is 50256.
START_ID, END_ID = 50257, 50258
LEARNED_ROLE = "assistant"

TURN_SCHEMA = "conv_id long, turn long, turn_no long, ids array<int>, loss array<boolean>"
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def assemble_turn(encode, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of one turn and which of them count for the loss."""
    # a line break ends the role, so one inside it is escaped as well
    header = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    segments = [([START_ID], 0), (encode(header + "\n"), 0),
                (encode(escape(text)), int(role == LEARNED_ROLE)), ([END_ID], 0), (encode("\n"), 0)]
    stops = np.cumsum([len(ids) for ids, _ in segments])
    change = np.zeros(stops[-1] + 1, np.int8)
    for (ids, learned), stop in zip(segments, stops):
        change[stop - len(ids)] += learned
        change[stop] -= learned
    return np.concatenate([np.asarray(ids, np.int32) for ids, _ in segments]), \
        np.cumsum(change[:-1]).astype(bool)


def read_turn(decode, ids: np.ndarray, loss: np.ndarray) -> tuple[str, str, str, int]:
    """Role, text, text under the loss mask, and characters of a formatted turn."""
    start, end = np.flatnonzero(ids == START_ID)[0], np.flatnonzero(ids == END_ID)[-1]
    body = decode(ids[start + 1:end].tolist())
    role, _, text = body.partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    tail = decode(ids[end + 1:].tolist())
    learned = unescape(decode(ids[loss].tolist()))
    return role, unescape(text), learned, len(START) + len(body) + len(END) + len(tail)


def format_turns(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each turn's ``ids`` and ``loss`` mask, with its ``turn`` and place ``turn_no``.

    The rows of a conversation lie in one partition, in order.
    """
    path = vocabulary or default_vocabulary()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last, place = byte_bpe(path).encode_ordinary, object(), 0
        for batch in batches:
            rows = []
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                last, place = conv_id, place + 1 if conv_id == last else 0
                rows.append((conv_id, turn, place, *assemble_turn(encode, role or "", text or "")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    list(zip(*rows)) or [()] * 5,
                    (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.bool_())))],
                ["conv_id", "turn", "turn_no", "ids", "loss"])

    return (conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                 "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(of, TURN_SCHEMA))


def conversation_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What the formatted conversations say, read back from ids and masks alone.

    ``turns`` is what :func:`format_turns` returns, in its order.  ``turns_sha256``
    is over role, line break, text, line break of every turn; ``loss_sha256`` and
    ``loss_chars`` over the text under the mask; both without escapes.
    """
    path = vocabulary or default_vocabulary()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(path)

        def decode(ids: list[int]) -> str:
            return encoding.decode(ids, errors="strict")

        last, sums = None, None
        for batch in batches:
            done = []
            for conv_id, ids, loss in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if sums is None or conv_id != last:
                    if sums is not None:
                        done.append(_digest_row(last, *sums))
                    last, sums = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned, chars = read_turn(
                    decode, ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False))
                sums[0] += 1
                sums[1].update(f"{role}\n{text}\n".encode())
                sums[2] += len(learned)
                sums[3].update(learned.encode())
                sums[4] += chars
            yield _digest_batch(done)
        if sums is not None:
            yield _digest_batch([_digest_row(last, *sums)])

    return turns.select("conv_id", "ids", "loss").mapInArrow(of, DIGEST_SCHEMA)


def _digest_row(conv_id, n_turns, turns, loss_chars, loss, chars) -> tuple:
    return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
