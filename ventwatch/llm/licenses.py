"""Find license notices: an exact set-similarity join of text blocks and templates.

A block contains a template if it holds at least ``CONTAINMENT`` of the template's
distinct words.  Templates are short notices; a block is a window of words whose
width is the next power of two that is twice the template's length or more, and
windows overlap by half, so every passage up to that half lies whole in one.

Words are ordered by their frequency in the corpus, rarest first.  A block can only
contain a template if it holds one of the template's first words in that order (the
prefix filter), has enough template words at all (length) and enough of them after
the shared one (position).  What passes is counted exactly.

Null texts are empty.  Every row gives one output row, repeated rows and null ids
included.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwatch.llm.links import checkpointed

CONTAINMENT = 0.8
WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

#: Names that state a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices of common licenses.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy "
               "of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
]


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())  # bytes.lower() changes A-Z alone


def block_width(words: int) -> int:
    return 1 << math.ceil(math.log2(2 * words))


def corpus_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of the templates occurs in all texts."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(filter(vocabulary.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([*seen.keys()], pa.binary()),
                                          pa.array([*seen.values()], pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(of, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in counted.collect()}  # one row per template word at most


def scan(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
         phrases: Mapping[str, str] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """License phrases and notices in every document.

    Returns ``doc_id``, ``n_words``, the number of ``places`` of phrases with the
    ``first_word`` and ``last_word`` at which they start, their ``base_labels``, all
    ``labels``, and as ``score`` the largest share of a template or phrase found.
    """
    texts = [(label, frozenset(words_of(text)), len(words_of(text))) for label, text in templates]
    vocabulary = frozenset().union(*(words for _, words, _ in texts))
    counts = corpus_counts(docs, vocabulary)
    rank = {word: i for i, word in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    needed = [math.ceil(containment * len(words) - 1e-9) for _, words, _ in texts]
    ordered = [sorted(rank[word] for word in words) for _, words, _ in texts]

    # per block width: the words that start a match, and the fewest words one needs
    starts: dict[int, set[int]] = {}
    fewest: dict[int, int] = {}
    for (_, words, length), ranks, need in zip(texts, ordered, needed):
        width = block_width(length)
        starts.setdefault(width, set()).update(ranks[:len(ranks) - need + 1])
        fewest[width] = min(need, fewest.get(width, need))
    named = [(phrase.encode().split(), label) for phrase, label in phrases.items()]
    last_words = {words[-1] for words, _ in named}

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                ranks = {i: rank[word] for i, word in enumerate(words) if word in rank}
                places = sorted((i - len(phrase) + 1, label) for i in ranks.keys() | _ends(words, last_words)
                                if words[i] in last_words for phrase, label in named
                                if i + 1 >= len(phrase) and words[i - len(phrase) + 1:i + 1] == phrase)
                rows.append({
                    "doc_id": doc_id, "n_words": len(words), "places": len(places),
                    "first_word": places[0][0] if places else None,
                    "last_word": places[-1][0] if places else None,
                    "base_labels": sorted({label for _, label in places}),
                    "blocks": [{"width": width, "words": found} for width in starts
                               for found in _blocks(ranks, width, starts[width], fewest[width])]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("places", pa.int64()),
        ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())),
        ("blocks", pa.list_(pa.struct([("width", pa.int32()), ("words", pa.list_(pa.int32()))])))])
    found = checkpointed(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        of, "doc_id long, n_words long, places long, first_word long, last_word long, "
            "base_labels array<string>, blocks array<struct<width int, words array<int>>>"
    )).withColumn("row", F.monotonically_increasing_id())

    known = docs.sparkSession.createDataFrame(
        [(label, block_width(length), ranks, need, at, ranks[at])
         for (label, _, length), ranks, need in zip(texts, ordered, needed)
         for at in range(len(ranks) - need + 1)],
        "label string, width int, template array<int>, need int, at int, word int")
    blocks = (found.select("row", F.explode("blocks").alias("block")).select("row", "block.*")
              .select("row", "width", "words", F.posexplode("words").alias("place", "word")))
    after = F.least(F.size("template") - F.col("at"), F.size("words") - F.col("place"))
    shared = F.size(F.array_intersect("words", "template"))
    matches = (blocks.join(F.broadcast(known), ["width", "word"])  # a few rows per template
               .where((F.size("words") >= F.col("need")) & (F.col("at") + after >= F.col("need")))
               .where(shared >= F.col("need"))
               .groupBy("row").agg(F.collect_set("label").alias("more"),
                                   F.max(shared / F.size("template")).alias("share")))
    labels = F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>")))
    return found.drop("blocks").join(matches, "row", "left").select(
        "doc_id", "n_words", "places", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _ends(words: list[bytes], last_words: set[bytes]) -> set[int]:
    return {i for i, word in enumerate(words) if word in last_words}


def _blocks(ranks: dict[int, int], width: int, starts: set[int], fewest: int) -> Iterator[list[int]]:
    """Template words, rarest first, of each window that could contain a template."""
    half = width // 2
    likely = {i // half for i, rank in ranks.items() if rank in starts}
    for block in sorted(likely | {i - 1 for i in likely if i}):
        found = {ranks[i] for i in range(block * half, block * half + width) if i in ranks}
        if len(found) >= fewest and not found.isdisjoint(starts):
            yield sorted(found)
