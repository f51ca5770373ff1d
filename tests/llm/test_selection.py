"""Similarity joins, resampling and token alignment against brute-force versions."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from test_documents import components, words
from ventwatch.llm import alignment, jaccard, resampling

ODD = [None, "", " \n\t ", "one", "a b c", "A B  c", "a b c d e", "Ä b c D", "x " * 3000]


def documents(spark, texts):
    rows = [(i, text, "n/a") for i, text in enumerate(texts)]
    rows += [rows[4], rows[4], (None, texts[3], None), (None, texts[-1], None), (1, texts[-2], None)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, component_id string")


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize("crowd", [1, 32])
def test_jaccard_groups_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(jaccard, "CROWD", crowd)
    rng = random.Random(12)
    passage = words(rng, 60)
    texts = ODD + [f"{words(rng, 40)} {passage} {words(rng, 40)}" for _ in range(40)] + [passage, passage + " end"]
    for _ in range(6):  # families: each text a small change away from one of the others
        family = [words(rng, rng.choice((12, 60, 300)))]
        for _ in range(12):
            text = rng.choice(family).split()
            text[rng.randrange(len(text))] = words(rng, 1)
            family.append(" ".join(text))
        texts += family
    rows, frame = documents(spark, texts)
    sets = [shingles(text) for _, text, _ in rows]
    near = [(i, j) for i, j in combinations(range(len(rows)), 2)
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    group, smallest = components(range(len(rows)), near), {}
    for i, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            smallest[group[i]] = min(doc_id, smallest.get(group[i], doc_id))
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_documents(frame).collect()]
    assert sorted(got, key=str) == sorted(((row[0], len(sets[i]), smallest.get(group[i]))
                                           for i, row in enumerate(rows)), key=str)
    assert jaccard.similar_documents(frame.limit(0)).count() == 0


def features(text):
    found = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(run.encode()) % 10000 for run in runs]


def test_resampling_matches_a_full_sort(spark):
    rng = random.Random(13)
    texts = ODD + [words(rng, rng.randint(1, 90)) for _ in range(300)]
    rows, frame = documents(spark, texts)
    wanted = [words(rng, 30) for _ in range(20)] + [None, texts[40]]
    corpus = Counter(b for _, text, _ in rows for b in features(text)[1])
    target = Counter(b for text in wanted for b in features(text)[1])
    total, aim = sum(corpus.values()), sum(target.values())
    want = []
    for doc_id, text, _ in rows:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * (total + 10000) / ((corpus[b] + 1) * (aim + 10000))))
                     for b in found)
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((n_words, (doc_id, len(found), weight, score)))
    able = sorted((row for n, row in want if n >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = able[:30 * len(able) // 100]
    goal = spark.createDataFrame([(text,) for text in wanted], "text string")
    got = resampling.resample(frame.repartition(5), goal, percent=30).select(
        "doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted((tuple(r)[:4] for r in got), key=str) == sorted((row for _, row in want), key=str)
    ranked = sorted((r for r in got if r.rank is not None), key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, len(drawn) + 1)) and [tuple(r)[:4] for r in ranked] == drawn
    assert resampling.resample(frame.limit(0), goal).count() == 0


def test_nth_key_with_ties(spark):
    rng = random.Random(14)
    values = [(rng.randrange(-4, 4), rng.randrange(6)) for _ in range(500)]
    frame = spark.createDataFrame(values, "x long, y long").repartition(7).select(F.struct("x", "y").alias("key"))
    for n in (1, 2, 250, 499, 500):
        assert resampling.nth_key(frame, n) == sorted(values)[n - 1]
    assert resampling.nth_key(frame, 501) is None


def test_long_texts_are_hashed_in_parts(monkeypatch):
    found = resampling.words_of(words(random.Random(15), 500))
    whole = Counter(np.concatenate([*resampling.bucket_parts(found)]).tolist())
    monkeypatch.setattr(resampling, "CHUNK", 7)
    assert Counter(np.concatenate([*resampling.bucket_parts(found)]).tolist()) == whole


def token_ranges(parts):
    ends = np.cumsum([len(part) for _, part in parts]).tolist()
    return [(token, start, end) for (token, _), start, end in zip(parts, [0, *ends], ends)]


@pytest.fixture(scope="module")
def slow_alignment():
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    signs = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def align(text):
        """Ranges of both tokenizations, or None; every pair of tokens is compared."""
        data = f" {text}".encode()
        a = [(i, bytes(signs[c] for c in byte_level.id_to_token(i)))
             for i in byte_level.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("\u2581", " ").encode())
             for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        if not text or b"".join(p for _, p in a) != data or b"".join(p for _, p in b) != data:
            return None
        a, b = token_ranges(a), token_ranges(b)
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {f for *_, f in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        return len(a), len(b), links, groups

    return align


@pytest.mark.parametrize("shard_keys", [50, 200_000])
def test_alignment_matches_all_token_pairs(spark, monkeypatch, slow_alignment, shard_keys):
    monkeypatch.setattr(alignment, "SHARD_KEYS", shard_keys)
    rng = random.Random(16)
    texts = [None, "", " ", "one", "Two  spaces", "a\nb\tc", "<|endoftext|> </s> <0x41>", "naïve 漢字 🙂 \u2581", "ﬁne",
             *[words(rng, rng.randint(1, 40)) for _ in range(30)], *["the same words again"] * 3]
    rows, frame = documents(spark, texts)
    found = [slow_alignment(text) for _, text, _ in rows]
    counts = Counter(pair for one in found if one for pair in set(one[2]))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    want = [(doc_id, 0, 0, 0, 0, "", 0, 0) if not one else (
        doc_id, one[0], one[1], len(one[3]), len(one[2]), sha256(";".join(one[3]).encode()).hexdigest(),
        sum(counts[pair] == best[pair[0]] for pair in one[2]), sum(counts[pair] for pair in one[2]))
        for (doc_id, *_), one in zip(rows, found)]
    for at_once in (1, 8_000_000):
        got = alignment.aligned(frame, keys_at_once=at_once * shard_keys // 50 or 1)
        got = got.select("doc_id", *alignment.COUNTS, "groups_sha256", "n_best", "count_sum").collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
        if shard_keys > 50:
            break
    assert alignment.aligned(frame.limit(0)).count() == 0
