"""Packing, chat, archive, neighbour and toxicity operators: exact checks on small rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ventwatch.llm import chat, neighbours, packing, queries, toxicity, warc

ODD = [None, "", " ", "<|endoftext|>", "a" * 3000, "naïve 東京 😀​\r\n\t x", "it's 12345 !!! \n\n  y"]


def test_ids_equal_the_tokenizer_file(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rng = random.Random(0)
    texts = [t or "" for t in ODD] + ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x3000)]))
                                              for _ in range(200)) for _ in range(50)]
    encode = packing.byte_bpe(packing.default_vocabulary()).encode_ordinary
    assert all(encode(t) == tokenizer.encode(t, add_special_tokens=False).ids for t in texts)


def test_packing_places_every_piece_once(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices(["one", "two", "xyzzy"], k=rng.randint(1, 900))) for _ in range(150)]
    docs = spark.createDataFrame([(i % 140, t) for i, t in enumerate(texts)], "doc_id long, text string")
    pieces = packing.pack(packing.tokenized_pieces(docs, max_tokens=256, with_ids=True), max_tokens=256).collect()
    assert sum(r.length for r in pieces) == sum(
        len(packing.byte_bpe(packing.default_vocabulary()).encode_ordinary(t or "")) + 1 for t in texts)
    by_sequence = {}
    for r in pieces:
        assert r.length == len(r.ids) and (r.piece == 0 or r.length == 256)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= 1.02 * sum(r.length for r in pieces) / 256 + 1
    assert packing.pack(packing.tokenized_pieces(docs.limit(0))).count() == 0


@pytest.mark.parametrize("measure", ["dot", "norm"])
def test_best_fit_keeps_every_capacity(measure):
    lengths = np.random.default_rng(0).integers(1, 101, 400)
    bins, _ = packing.best_fit(lengths, 100, 4, 5000 + 5001, measure)
    for b in np.unique(bins):
        held = lengths[bins == b]
        assert held.sum() <= 100 and len(held) <= 4 and (held ** 2).sum() <= 10001


def test_chat_reads_back_what_was_said(spark):
    # made-up turns, some of which imitate the marks between turns
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|im_end|> <\\\\| <|"),
             (2, None, None, None), (2, 0, "assistant", "b\n"), (2, 0, "assistant", "a"), (2, 1, "a\\n\nb", "é"),
             (3, 5, "assistant", "x"), (3, 5, "assistant", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(frame)).collect()}
    for conv in (1, 2, 3):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_archive_round_trip(spark, scratch):
    page = "<p>same</p>" * 20
    rows = [(5, "http://a", page), (3, "http://b\r\nX: 1", page), (9, None, page), (1, "u", None), (2, "u", None),
            (4, "u", "short"), (6, "u", "short"), (7, "u", "é\r\n\r\n" * 5000)]
    path = str(scratch / "warc")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    warc.write_bundles(pages, path, frame_bytes=200, bundle_bytes=100)
    got = {r.page_id: r for r in warc.read_records(spark, path).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), got[page_id]
        revisit = html == page and page_id != 3
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert revisit or r.payload == payload
    for r in warc.index_bundles(spark, path).collect():
        data = open(r.path.removeprefix("file:"), "rb").read()
        frame = warc.read_frame(data, r.frame_start, r.frame_bytes)
        assert warc.parse_record(frame, r.offset)[0]["page_id"] == r.page_id


def test_archived_pages_are_found_at_their_places(spark, scratch):
    rows = [(i % 40 or None, f"http://{i}", f"page {i} " * 30) for i in range(50)]
    folder = str(scratch / "archived")
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    found = queries.archived_pages(spark, folder).collect()
    assert len(found) == len(rows)
    for r in found:
        data = open(r.path.removeprefix("file:"), "rb").read()
        record = warc.parse_record(warc.read_frame(data, r.frame_start, r.frame_bytes), r.offset)[0]
        assert (record["page_id"], record["payload_digest"]) == (r.page_id, r.payload_digest)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((30, 24))
    vectors = [list(map(float, centres[i % 30] + 0.4 * rng.standard_normal(24))) for i in range(3000)]
    vectors[100:140] = [vectors[0]] * 40
    odd = [None, [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0] * 3]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 50 == 0, cell_rows=500).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(got) == list(range(0, 3000, 50))
    hits = 0
    for query, found in got.items():
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores.round(12)))[:5]
        assert [rank for rank, _, _ in sorted(found)] == [1, 2, 3, 4, 5]
        assert all(abs(scores[v] - s) < 1e-9 for _, v, s in found)
        hits += len(set(best) & {v for _, v, _ in found})
    assert hits >= 0.9 * 5 * len(got)
    assert {v for _, v, _ in got[0]} == {100, 101, 102, 103, 104}
    assert neighbours.nearest(frame.where("vec_id = 0"), F.lit(True)).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = toxicity.Network(1)
    network.p = {name: value.astype(float) for name, value in network.p.items()}
    table = rng.standard_normal((20, toxicity.INPUTS))
    windows = rng.integers(1, 20, (3, toxicity.WINDOW))
    windows[1, 9:] = 0
    kept, slope = [], rng.standard_normal(3)
    network.forward(table, windows, kept)
    found = network.gradients(kept, slope)
    for name, value in network.p.items():
        at = np.unravel_index(rng.integers(value.size), value.shape)
        sides = []
        for step in (1e-2, -2e-2):
            value[at] += step
            sides.append(network.forward(table, windows) @ slope)
        value[at] += 1e-2
        assert found[name][at] == pytest.approx((sides[0] - sides[1]) / 2e-2, rel=0.05, abs=2e-3)


def test_toxic_documents_are_told_apart(spark):
    rng = random.Random(0)
    plain = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]

    def text(toxic: bool) -> str:
        found = rng.choices(plain, k=rng.randint(5, 150))
        for _ in range(3 * toxic):
            found.insert(rng.randrange(len(found)), rng.choice(["vile", "nasty", "rotten"]))
        return " ".join(found)

    docs = [(i, text(i % 5 == 0), i % 5 == 0) for i in range(600)]
    model = toxicity.ToxicityModel([t for _, t, _ in docs[:400]], [int(y) for *_, y in docs[:400]])
    frame = spark.createDataFrame([(i, t) for i, t, _ in docs[400:]] + [(-1, None), (-2, "")], "doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in toxicity.toxicity_scores(frame, model).collect()}
    right = sum((got[i] >= toxicity.THRESHOLD) == y for i, _, y in docs[400:])
    assert right >= 0.95 * 200 and got[-1] == got[-2] and 0 <= got[-1] <= 1
    assert toxicity.ToxicityModel([], []).scores(["x"]).tolist() == [0.0]
