"""Document quality by weak supervision.

Simple rules look at each document and vote to keep it, to reject it, or abstain.
Expectation-maximisation estimates, without labels, how often each rule's votes are
right; the posterior probability that a document is good then weighs all votes,
where a filter of hard rules would need every one to pass.

A null text has no words.  Every input row gives one output row, repeated rows
included.  An empty table has no votes to learn from and gives an empty result.
Everything runs as column expressions; only the counts of equal vote patterns, at
most ``3 ** len(RULES)`` rows, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
ROUNDS = 50
#: What is assumed of a rule's accuracy, with the weight of this share of all documents.
RIGHT, PRIOR = 0.9, 0.25

#: What speaks against a document, and then for it, whatever else it holds.
REJECT = {
    "short": f"n_words < {MIN_WORDS}",
    "odd_words": "word_chars not between 2.5 * n_words and 10 * n_words",
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "repeated_words": "n_repeat_words > 0.3 * n_words",
    "capitals": "n_capitals > 0.4 * word_chars",
    "few_words": "n_distinct < 2.5 * sqrt(n_words)",
}
KEEP = {
    "prose": "n_words > 0 and n_symbols <= 0.02 * n_words and n_capitals < 0.15 * word_chars "
             "and n_repeat_words < 0.1 * n_words and n_dup_lines <= 0.1 * n_lines",
}
RULES = [*REJECT, *KEEP]


def measured(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of each document's whole text."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform(F.slice("words", 3, F.greatest(F.size("words"), F.lit(1))), lambda third, i:
                         F.xxhash64(F.get("words", i), F.get("words", i + 1), third))
    rows = rows.select("doc_id", "text", "words", lines.alias("lines"), hashes.alias("hashes"))
    repeated = F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), _repeated_words("hashes")).otherwise(0)
    count = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated,
        "n_lines": F.size("lines"),
        "n_capitals": F.length(F.regexp_replace("text", r"\P{Lu}+", "")),
        "n_distinct": F.size(F.array_distinct("words")),
    }
    return rows.select("doc_id", *[value.cast("long").alias(name) for name, value in count.items()])


def _repeated_words(hashes: str) -> Column:
    """How many words lie in 3-word windows whose hash occurs more than once."""
    # equal windows lie side by side once sorted, each with its place in the text
    placed = F.sort_array(F.transform(hashes, lambda code, i: F.struct(code.alias("hash"), i.alias("at"))))

    def covered(windows: Column) -> Column:
        def same(window: Column, other: Column) -> Column:
            return F.coalesce(F.get(windows, other)["hash"] == window["hash"], F.lit(False))

        twice = F.filter(windows, lambda window, i: same(window, i - 1) | same(window, i + 1))
        words = F.transform(twice, lambda window: F.sequence(window["at"], window["at"] + 2))
        return F.size(F.array_distinct(F.flatten(words)))

    # as the only item of an array, the sorted windows are worked out once
    return F.transform(F.array(placed), covered)[0]


def with_votes(counts: DataFrame) -> DataFrame:
    """Add a column per rule: 1 to keep, -1 to reject, 0 to abstain."""
    return counts.withColumns({
        f"vote_{name}": F.when(F.expr(condition), vote).otherwise(0)
        for rules, vote in ((REJECT, -1), (KEEP, 1)) for name, condition in rules.items()})


def learn_weights(patterns: Sequence[tuple[Sequence[int], int]]) -> list[float]:
    """The log odds that each rule's votes are right, from ``(votes, count)`` pairs.

    Rules count as independent given whether a document is good, abstaining tells
    nothing, and good and bad are equally likely beforehand.  A rule is taken to be
    right ``RIGHT`` of the time until its votes on a good part of the documents say
    otherwise; without that, rules that seldom meet could settle on any accuracy.
    """
    prior = PRIOR * sum(count for _, count in patterns)
    weights = [math.log(RIGHT / (1 - RIGHT))] * len(RULES)
    for _ in range(ROUNDS):
        good = [1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, votes)))) for votes, _ in patterns]
        for rule in range(len(RULES)):
            right, cast = RIGHT * prior, prior
            for g, (votes, count) in zip(good, patterns):
                if votes[rule]:
                    right += count * (g if votes[rule] > 0 else 1 - g)
                    cast += count
            weights[rule] = math.log(right / (cast - right)) if cast else 0.0
    return weights


def judged(votes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``quality``, the posterior of a good document, and ``good``: at ``threshold`` or above.

    ``votes`` is read twice; keep it in a checkpoint if it is costly.
    """
    names = [f"vote_{name}" for name in RULES]
    patterns = [(row[:-1], row[-1]) for row in votes.groupBy(*names).count().collect()]
    score = F.lit(0.0)
    for name, weight in zip(names, learn_weights(sorted(patterns))):
        score = score + weight * F.col(name)
    return (votes.withColumn("quality", 1 / (1 + F.exp(-score)))
            .withColumn("good", F.col("quality") >= threshold))
