"""Remove lines that nearly repeat elsewhere in the corpus, keeping one of each.

A line's shingles are the ``SHINGLE`` characters from every position on, in lower case
and with white space run together, so that one changed letter spoils only the few
shingles around it.  A shorter line is one shingle.  The MinHash signature is made of
longer shingles, of ``SIGNED`` characters, because unlike lines hardly ever share two of
these.  It holds the ``MINIMA`` smallest in an order that puts shingles starting with a
letter of ``LEADS`` first and goes by hash among these and among the others: most lines
have enough of the first kind, and only those are hashed then.  Each run of ``RUN``
minima is a band, and in lines with few shingles each single one is too; of 3,000 lines
that random edits had brought close to similarity 0.8, 0.9997 shared a band with the
original, and all of these had ``ALIKE`` minima or more in common.  Lines that share a
band and so many minima are compared exactly, over all their shingles, and distributed
union-find joins the similar ones; of each group the line with the smallest document id,
row and line number stays.  Equal lines count as one throughout.

In a band that more than ``NEXT`` + 1 lines share, each is first compared with the
band's first line and the ``NEXT`` that follow it in the order of their other minima,
which joins families of near copies cheaply.  Lines of such a band that are then still
in different groups are compared if they have one of their rarest minima in common, as
all have that are alike.  Where more than ``CROWD`` lines have one in common, their
rarest shingles bring them together instead, and ``ALIKE`` minima in common are asked for too.

Lines without a letter, such as rules, brackets and single numbers, are structure, not
content, and stay, as do blank ones; rows of ``ROW_WORDS`` figures or more are content.
A document that loses all its words goes; one that had none stays, null text included.
Rows are told apart by a key of their own, so null and repeated document ids do no harm,
and other columns, whatever their names, come through unchanged.  No documents give no
documents.  Arrow batches are used to compare lines; all else runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventwatch.llm.links import checkpointed, common_values, connected_components, rarest_pairs
from ventwatch.operators.common import bounded_broadcast
from ventwatch.session import stage

SHINGLE = 5
SIGNED = 9
MINIMA, RUN = 12, 2
ALIKE = 5
LEADS = "drlmg"
NEXT = 4
CROWD = 32
ROW_WORDS = 5
SIMILARITY = 0.8
#: The texts of lines to compare are sent to every executor up to this size in all.
BROADCAST_BYTES = 32 << 20
#: Pairs that one task compares.
TASK_PAIRS = 20_000
#: So many bytes of UTF-32 text are compared at once, and rows of at most so many bits in number.
COMPARED_BYTES, ROW_BITS = 8 << 20, 15
#: So many shared bands (some 20 bytes each) are sent too, which saves shuffling all bands.
BROADCAST_BANDS = 1_000_000
#: Shared bands are looked for in so many parts, one after the other, to keep less on disk at once.
PARTS = 4

#: In UTF-32 every character has this many bytes, so that each is found without a search.
WIDTH = 4
WORDS = r"[^\x20\x09-\x0D]+"
CONTENT = rf"\p{{L}}|^\s*+(?:\S++\s++){{{ROW_WORDS - 1}}}\S"


def folded(line: Column) -> Column:
    """The line in lower case, without white space around it, and single spaces inside."""
    wide = line.contains("  ")
    for space in "\t\r\x0b\x0c":
        wide = wide | line.contains(space)
    return F.trim(F.lower(F.when(wide, F.regexp_replace(line, r"\s+", " ")).otherwise(line)))


def shingle_hashes(line: Column) -> Column:
    """The distinct hashes of all shingles of a folded line."""

    def hashes(chars: Column) -> Column:
        last = F.greatest(F.octet_length(chars) - WIDTH * (SHINGLE - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last, F.lit(WIDTH)), lambda start: F.hash(
            F.substring(chars, start, F.lit(WIDTH * SHINGLE))))

    # as the only item of an array, the line is encoded once
    return F.array_distinct(F.transform(F.array(F.encode(line, "UTF-32")), hashes)[0])


def signed(lines: DataFrame) -> DataFrame:
    """``lines`` (with a ``line``) and its ``minima``, in place of the line."""
    others = [c for c in lines.columns if c != "line"]

    def led_by(letters: str) -> Column:
        found = F.regexp_extract_all("folded", F.lit(f"(?s)(?=([{letters}].{{{SIGNED - 1}}}))"), F.lit(1))
        return F.sort_array(F.array_distinct(F.transform(found, lambda shingle: F.hash(shingle))))

    first = lines.select(*others, folded(F.col("line")).alias("folded")).select("*", led_by(LEADS).alias("minima"))
    short = F.length("folded") < SIGNED
    return first.select(*others, F.when(F.size("minima") >= MINIMA, F.slice("minima", 1, MINIMA)).when(
        short, F.array(F.hash("folded"))).otherwise(
        F.slice(F.concat("minima", led_by(f"^{LEADS}")), 1, MINIMA)).alias("minima"))


def content_lines(rows: DataFrame) -> DataFrame:
    """``row``, ``line_no`` (from 0), ``line`` and its ``key``, of all lines with content."""
    return (rows.select("row", F.posexplode(F.split("doc.text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(CONTENT)).withColumn("key", F.xxhash64("line")))


def _bands(signatures: DataFrame, part: int) -> DataFrame:
    """Each line once per band of this ``part``, with ``beside``, the minimum that follows the band's."""
    n, at = F.size("minima"), F.col("at")
    # bands of one minimum are numbered from 1 - n to 0, longer ones from 1
    numbers = F.sequence(F.when(n < MINIMA, 1 - n).otherwise(1), F.greatest(n - RUN + 1, F.lit(0)))
    start, run = F.when(at < 1, at + n).otherwise(at), F.when(at < 1, 1).otherwise(RUN)
    return (signatures.select("key", "minima", F.explode(numbers).alias("at"))
            .where(F.pmod(F.get("minima", start), F.lit(PARTS)) == part)
            .select("key", "minima", F.xxhash64(F.slice("minima", start, run)).alias("band"),
                    F.get("minima", start + run - 1).alias("beside")))


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``pairs`` (keys ``a`` and ``b``) whose lines are similar, by all their shingles.

    The texts are sent to every executor or shuffled to the pairs, by their size in all.
    """
    ends = bounded_broadcast(checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()),
                             BROADCAST_BANDS)
    texts = checkpointed(lines.join(ends, "key").groupBy("key").agg(F.first("line").alias("line"))
                         .select("key", folded(F.col("line")).alias("line")))
    size = texts.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        texts = F.broadcast(texts)
        tasks = max(pairs.sparkSession.sparkContext.defaultParallelism, pairs.count() // TASK_PAIRS)
        pairs = pairs.repartition(tasks)  # narrow rows, but much work for each
    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("of_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("line").alias("of_b")), "b"))

    def chars(text: str) -> Column:  # a shorter line is one shingle, so it is filled up
        return F.encode(F.rpad(text, F.greatest(F.length(text), F.lit(SHINGLE)), F.lit(" ")), "UTF-32").alias(text)

    return both.select("a", "b", chars("of_a"), chars("of_b")).mapInArrow(_similar_rows, "a long, b long")


def _similar_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a`` and ``b`` of the rows whose texts, in UTF-32, are similar."""
    for batch in batches:
        if not len(batch):
            continue
        texts = [side.cast(pa.large_binary()) for side in (batch["of_a"], batch["of_b"])]
        ends = sum(np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1] for text in texts)
        alike, start = np.zeros(len(batch), bool), 0
        while start < len(batch):  # as many rows at once as fit the memory set aside, one at least
            stop = max(int(np.searchsorted(ends, ends[start] + COMPARED_BYTES, "right")) - 1, start + 1)
            stop = min(stop, start + (1 << ROW_BITS))
            alike[start:stop] = similar_texts(*[text.slice(start, stop - start) for text in texts])
            start = stop
        yield batch.select(["a", "b"]).filter(pa.array(alike))


def similar_texts(one: pa.Array, other: pa.Array) -> np.ndarray:
    """Whether each text of ``one`` is similar to that of ``other`` in its place."""
    # a number holds a shingle's row, hash and side, so that one sort brings equal shingles of a row together
    both = np.concatenate([_row_shingles(one) << np.uint64(1), _row_shingles(other) << np.uint64(1) | np.uint64(1)])
    both.sort()
    both = both[np.concatenate([[True], both[1:] != both[:-1]])]
    rows = (both >> np.uint64(64 - ROW_BITS)).astype(np.int64)
    sizes = np.bincount(rows, minlength=len(one))
    common = np.bincount(rows[1:][both[1:] >> np.uint64(1) == both[:-1] >> np.uint64(1)], minlength=len(one))
    return common >= SIMILARITY * (sizes - common)


def _row_shingles(texts: pa.Array) -> np.ndarray:
    """The row and hash of every shingle of UTF-32 texts, in the lower 63 bits."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] // WIDTH
    chars = np.frombuffer(texts.buffers()[2] or b"", ">u4", ends[-1] - ends[0], ends[0] * WIDTH).astype(np.uint64)
    chars = np.concatenate([chars, np.zeros(SHINGLE - 1, np.uint64)])
    sizes = np.diff(ends)
    hashes = np.zeros(len(chars) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        hashes = (hashes + chars[i:i + len(hashes)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    rows = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    place = np.arange(len(rows)) - np.repeat(ends[:-1] - ends[0], sizes)
    whole = place <= np.repeat(sizes - SHINGLE, sizes)
    return (rows << np.uint64(63 - ROW_BITS) | hashes >> np.uint64(ROW_BITS + 1))[whole]


def _alike(minima: str, others: str) -> Column:
    """Whether two signatures have as much in common as those of similar lines."""
    return F.size(F.array_intersect(minima, others)) >= F.least(F.lit(ALIKE), F.size(minima), F.size(others))


def _pair(a: Column, b: Column) -> list[Column]:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def _band_members(bands: DataFrame) -> DataFrame:
    """The rows of bands that different lines share, each once."""
    shared = checkpointed(bands.groupBy("band").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                          .where(F.col("first") != F.col("last")).select("band"))
    return checkpointed(bands.join(bounded_broadcast(shared, BROADCAST_BANDS), "band").distinct())


def line_groups(lines: DataFrame, signatures: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the keys of all lines that have a similar one.

    ``lines`` has ``key`` and ``line``; ``signatures`` has ``key`` and ``minima``.
    Either may have a line more than once.
    """
    members = reduce(DataFrame.unionAll, [_band_members(_bands(signatures, part)) for part in range(PARTS)])
    order = Window.partitionBy("band").orderBy("beside", "key")
    line = F.struct("key", "minima")
    others = F.array(F.first(line).over(order), *[F.lead(line, i).over(order) for i in range(1, NEXT + 1)])
    pairs = checkpointed(members.select("key", "minima", others.alias("others"))
                         .select("key", "minima", F.explode("others").alias("other"))
                         .where((F.col("key") != F.col("other.key")) & _alike("minima", "other.minima"))
                         .select(*_pair(F.col("key"), F.col("other.key"))).distinct())
    groups = checkpointed(connected_components(_similar(pairs, lines)))

    crowded = members.groupBy("band").agg(F.count("*").alias("lines")).where(F.col("lines") > NEXT + 1)
    apart = _links_apart(lines, members.join(crowded, "band").select("band", "key", "minima"), groups)
    return connected_components(groups.unionAll(apart))


def _links_apart(lines: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Similar lines among the ``members`` of crowded bands that share no group yet.

    A band whose lines are all in one group needs no more links.  The others' lines meet
    in their rarest minima: with all minima in one order, two full signatures that have
    ``ALIKE`` in common share one of the first ``MINIMA`` - ``ALIKE`` + 1 of each.
    """
    named = checkpointed(members.join(groups, F.col("key") == F.col("node"), "left")
                         .select("band", "key", "minima", F.coalesce("component", "key").alias("group")))
    mixed = named.groupBy("band").agg(F.min("group").alias("one"), F.max("group").alias("other")).where("one != other")
    met = checkpointed(named.join(mixed, "band").select("key", "group", "minima").distinct())
    each = met.repartition("key").select("*", F.explode("minima").alias("hash"))
    often = common_values(each, "hash", "lines")
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.col("lines").asc_nulls_first(), "hash"))
    rare = checkpointed(each.join(often, "hash", "left").withColumn("place", place)
                        .where(F.col("lines").isNotNull() & ((F.size("minima") < MINIMA)
                                                             | (F.col("place") <= MINIMA - ALIKE + 1))))
    few = rare.where(F.col("lines") <= CROWD)
    apart = F.expr("a.hash = b.hash and a.group < b.group") & _alike("a.minima", "b.minima")
    pairs = few.alias("a").join(few.alias("b"), apart).select(*_pair(F.col("a.key"), F.col("b.key")))

    common = checkpointed(rare.where(F.col("lines") > CROWD).select("key", "group", "minima").distinct())
    sent = bounded_broadcast(common)
    sets = checkpointed(lines.join(sent.drop("minima"), "key").groupBy("key", "group").agg(F.first("line").alias("line"))
                        .select("key", "group", shingle_hashes(folded(F.col("line"))).alias("hashes")))
    # dealt out as whole sets, members need no shuffle to find their place in the set
    members = sets.repartition("key").select("key", "group", F.size("hashes").alias("n"), F.explode("hashes").alias("member"))
    met = (rarest_pairs(members, SIMILARITY)
           .join(sent.select(F.col("key").alias("a"), F.col("minima").alias("of_a")), "a")
           .join(sent.select(F.col("key").alias("b"), F.col("minima").alias("of_b")), "b")
           .where(_alike("of_a", "of_b")).select("a", "b"))
    return _similar(checkpointed(pairs.unionAll(met).distinct()), lines)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` freed of lines that another line already says."""
    spark = docs.sparkSession
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), spark, "rows")
    lines = content_lines(rows)
    places = stage(signed(lines), spark, "lines")

    groups = line_groups(lines, places.select("key", "minima")).select(F.col("node").alias("key"), "component")
    copied = places.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    classes = checkpointed(groups.unionAll(
        copied.join(groups, "key", "left_anti").select("key", F.col("key").alias("component"))))
    ids = rows.select("row", F.col("doc.doc_id").alias("doc_id"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "line_no")
    repeated = checkpointed(places.select("row", "line_no", "key").join(bounded_broadcast(classes), "key")
                            .join(ids, "row").select("component", "row", "line_no", place.alias("place")))
    stays = repeated.groupBy("component").agg(F.min("place").alias("stays"))
    gone = (repeated.join(stays, "component").where("place != stays")
            .groupBy("row").agg(F.collect_set("line_no").alias("gone")))

    def left(all_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("gone"))
        return F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")

    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(
        F.transform(F.array(F.split("doc.text", "\n")), left)[0])  # as an array's only item, split once
    return (rows.join(bounded_broadcast(checkpointed(gone)), "row", "left").select(F.col("doc").withField("text", text).alias("doc"), "gone")
            .where(F.col("gone").isNull() | F.col("doc.text").rlike(WORDS)).select("doc.*"))
