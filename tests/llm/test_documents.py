"""Text operators against brute-force versions on small, odd rows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from ventwatch.llm import licenses, lines, links, mixing, quality, simhash
from ventwatch.session import stage

SCHEMA = "doc_id long, text string, lang string, source string, size string, toxicity string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [words(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", texts[2].upper(), None, "", "  \n ", "\n\n", "a b", "x" * 5000,
              words(rng, 6000), "çà et là\n" * 30, "###" * 40]
    out = [(i, t, "en", f"s{i % 5}" if i % 7 else None, "9", None) for i, t in enumerate(texts)]
    return out + [out[3], out[3], (None, texts[4], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def components(nodes, pairs):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(0, i) for i in range(300, 330)]
    pairs += [(i, i + 1) for i in range(400, 430)] + [(7, 7)]
    got = {r.node: r.component for r in links.connected_components(spark.createDataFrame(pairs, "a int, b int")).collect()}
    want = components({n for a, b in pairs if a != b for n in (a, b)}, pairs)
    assert got == want


def slow_fingerprint(text):
    found = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    if not found:
        return 0
    codes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + 3]), 42) for i in range(max(1, len(found) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(c >> bit & 1 for c in codes) > len(codes))


def test_simhash_groups_match_all_pairs(docs, rows):
    got = [(r.doc_id, r.code % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()]
    codes = [slow_fingerprint(row[1]) for row in rows]
    near = [(a, b) for a, b in combinations(set(codes), 2) if (a ^ b).bit_count() <= 2]
    group = components(set(codes), near)
    smallest = {}
    for row, code in zip(rows, codes):
        if row[0] is not None:
            smallest[group[code]] = min(row[0], smallest.get(group[code], row[0]))
    want = [(row[0], code, smallest[group[code]]) for row, code in zip(rows, codes)]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("crowd", [1, 32])
def test_close_links_connect_all_close_codes(spark, crowd):
    rng = random.Random(2)
    codes = {rng.getrandbits(64) for _ in range(20)}
    for code in list(codes):
        for _ in range(12):
            code ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            codes.add(code)
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    found = simhash.close_links(spark.createDataFrame(signed, "code long"), crowd=crowd).collect()
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= 2 for r in found)
    want = components(codes, [(a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= 2])
    got = components(codes, [(r.a % (1 << 64), r.b % (1 << 64)) for r in found])
    assert got == want


def test_license_notices(spark):
    bsd = next(text for label, text in licenses.TEMPLATES if label == "bsd")
    texts = ["Released under the MIT License. MIT license", "word " * 200 + bsd.replace("binary", "other") + " end",
             " ".join(bsd.split()[:8]), None, "", "GENERAL-public\nLicense", "mit", "mit licenses"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert [got[i].labels for i in range(8)] == ["mit", "bsd", "", "", "", "gpl", "", ""]
    assert (got[0].places, got[0].first_word, got[0].last_word, got[0].n_words) == (2, 3, 5, 7)
    assert got[1].base_labels == "" and 0.8 <= got[1].score < 1 and got[3].n_words == 0


def test_every_window_that_contains_a_template_is_found(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)]
    templates = [(f"t{i}", " ".join(rng.sample(vocabulary, 6))) for i in range(12)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 60))) for _ in range(80)]
    got = {r.doc_id: r.labels for r in licenses.scan(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), templates, {}).collect()}
    for i, text in enumerate(texts):
        parts = text.split()
        blocks = [set(parts[at:at + 16]) for at in range(0, len(parts), 8)]
        want = [label for label, t in templates if any(len(block & set(t.split())) >= 5 for block in blocks)]
        assert got[i] == ",".join(sorted(want))


def test_line_dedup_keeps_one_of_each_group(spark):
    rng = random.Random(4)
    line = words(rng, 40)
    near = line.rsplit(" ", 1)[0] + " changed"
    docs = [(1, f"{words(rng, 30)}\n{line}\nYes."), (2, f"{near}\n{words(rng, 30)}\nYes."), (3, line), (4, None),
            (5, ""), (6, f"{line}\n{line}"), (7, words(rng, 50)), (7, "same id"), (None, line)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, line string")
    got = sorted(((r.doc_id, r.text) for r in lines.without_repeated_lines(frame).collect()), key=str)
    second = docs[1][1].split("\n")[1]
    assert got == sorted([docs[0], (2, second), docs[3], docs[4], docs[6], docs[7]], key=str)
    assert lines.without_repeated_lines(frame.limit(0)).count() == 0


def test_line_dedup_sees_past_a_changed_letter(spark):
    """The misspelt line is made up for the test."""
    line = "Please read our privacy policy before you send us any message"
    frame = spark.createDataFrame([(1, line), (2, line.replace("policy", "pilicy"))], "doc_id long, text string")
    assert [tuple(r) for r in lines.without_repeated_lines(frame).collect()] == [(1, line)]


def test_line_dedup_takes_short_lines_but_not_structure(spark):
    texts = ["All rights reserved.\n---\n}\n12\nOne", "Two\n---\n}\n12\nAll rights reserved.", "版权所有\nthree", "版权所有\nfour"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(frame).collect()}
    assert got == {0: texts[0], 1: "Two\n---\n}\n12", 2: texts[2], 3: "four"}


def test_line_dedup_tells_rows_with_equal_ids_apart(spark):
    rng = random.Random(9)
    shared, one, two, three = (words(rng, 20) for _ in range(4))
    rows = [(1, shared), (None, f"{shared}\n{one}"), (None, two), (5, f"{shared}\n{one} {two}"), (5, three), (None, two)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.text) for r in lines.without_repeated_lines(frame).collect()), key=str)
    assert got == sorted([(1, shared), (None, one), (None, two), (5, f"{one} {two}"), (5, three)], key=str)


def signed_lines(frame):
    return lines.signed(frame.select("key", "line"))


def test_line_bands_find_nearly_all_similar_lines(spark):
    rng = random.Random(6)
    pairs = []
    for _ in range(300):
        first = words(rng, 45).split()
        second = list(first)
        for at in rng.sample(range(45), 2):
            second[at] = words(rng, 1)
        pairs.append((" ".join(first), " ".join(second)))
    frame = spark.createDataFrame([(t,) for pair in pairs for t in pair], "line string").withColumn("key", F.xxhash64("line"))
    signed = signed_lines(frame)
    sets = [tuple(map(set, pair)) for pair in zip(*[[r[0] for r in spark.createDataFrame(
        [(p[i],) for p in pairs], "line string").select(lines.shingle_hashes(F.col("line"))).collect()] for i in (0, 1)])]
    similar = sum(len(a & b) >= 0.8 * len(a | b) for a, b in sets)
    assert lines.line_groups(frame, signed).count() >= 0.98 * 2 * similar > 400


def test_bands_are_looked_for_in_parts_of_like_size(spark):
    """All parts together hold every band of a line once, so that only one part is on disk at a time."""
    rng = random.Random(9)
    frame = spark.createDataFrame([(words(rng, 30),) for _ in range(200)], "line string").withColumn("key", F.xxhash64("line"))
    signed = signed_lines(frame).localCheckpoint()
    sizes = [lines._bands(signed, part).count() for part in range(lines.PARTS)]
    assert sum(sizes) == 200 * (lines.MINIMA - lines.RUN + 1) and max(sizes) < 0.4 * sum(sizes)


def test_lines_are_compared_by_all_their_shingles():
    """Texts of any length and script, short ones filled up, against sets of their shingles."""
    rng = random.Random(12)
    texts = [words(rng, rng.randint(1, 40)) for _ in range(60)] + ["ab   ", "版权所有 ", "a" * 300, "😀 one two three"]
    pairs = [(t, t[:cut] + new + t[cut + 1:]) for t in texts for cut, new in ((2, "z"), (len(t) // 2, "é"), (len(t), ""))]
    one, other = (pa.array([p[i].encode("utf-32-be") for p in pairs], pa.large_binary()) for i in (0, 1))
    sets = [[{t[i:i + 5] for i in range(len(t) - 4)} for t in pair] for pair in pairs]
    want = [len(a & b) >= 0.8 * len(a | b) for a, b in sets]
    assert lines.similar_texts(one, other).tolist() == want and 60 < sum(want) < len(want)
    assert lines.similar_texts(one[7:], other[7:]).tolist() == want[7:]


def test_checkpoints_leave_no_shuffle_files(spark):
    def files():
        root = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f.getName() for f in (root.apply(i) for i in range(root.size())) if f.getName().startswith("shuffle_")}

    frame = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert len(frame.collect()) == 7
    before = files()
    kept = links.checkpointed(frame), stage(frame, spark, "counts")
    assert files() <= before
    assert [len(df.collect()) for df in (*kept, frame)] == [7, 7, 7]


def test_crowded_bands_lose_no_similar_lines(spark):
    """Many variants that are similar to one line only, not to each other."""
    rng = random.Random(8)
    base = words(rng, 40).split()
    texts = [" ".join(base)]
    for _ in range(150):
        variant = list(base)
        for at in rng.sample(range(40), 2):
            variant[at] = "".join(rng.choices("abcdefgh", k=9))
        texts.append(" ".join(variant))
    rng.shuffle(texts)
    frame = spark.createDataFrame([(t,) for t in texts], "line string").withColumn("key", F.xxhash64("line"))
    sets = {r.key: set(r.hashes) for r in frame.select(
        "key", lines.shingle_hashes(F.col("line")).alias("hashes")).collect()}
    hub = sets[frame.where(F.col("line") == " ".join(base)).first().key]
    similar = sum(len(s & hub) >= 0.8 * len(s | hub) for s in sets.values())
    got = lines.line_groups(frame, signed_lines(frame)).groupBy("component").count().agg(F.max("count")).first()[0]
    assert got >= 0.97 * similar > 100


def test_mixing_meets_targets(docs, rows):
    plan = mixing.mixing_plan(docs)
    got = mixing.counted(docs, plan).collect()
    assert len(got) == len(rows)
    sizes, taken, targets = {}, {}, {}
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or "")) and r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    order = sorted(sizes, key=lambda s: (s is None, s))
    level = {s: targets[s] / (5, 2, 1)[i % 3] for i, s in enumerate(order) if targets[s] < 2 * sizes[s] - 1e-6}
    assert max(level.values()) == pytest.approx(min(level.values()))
    assert all(r.source_size == sizes[r.source] for r in got)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_quality_counts_match_plain_python(docs, rows):
    got = {(r.doc_id, r.n_words): r for r in quality.measured(docs).collect()}
    for doc_id, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        shingles = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        covered = {i + j for i, s in enumerate(shingles) if shingles.count(s) > 1 for j in range(3)} if len(found) < 500 else None
        with_words = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = got[doc_id, len(found)]
        assert r.word_chars == sum(map(len, found)) and r.n_dup_lines == len(with_words) - len(set(with_words))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert covered is None or r.n_repeat_words == len(covered)


def test_quality_learns_which_rules_to_trust():
    names = quality.RULES
    vote = lambda **v: tuple(v.get(name, 0) for name in names)
    weights = dict(zip(names, quality.learn_weights([
        (vote(prose=1), 900), (vote(symbols=-1, capitals=-1), 60), (vote(short=-1, prose=1), 200)])))
    assert weights["symbols"] > weights["short"] and weights["prose"] > 1
    assert len(quality.learn_weights([])) == len(names)
