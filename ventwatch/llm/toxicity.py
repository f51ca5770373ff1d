"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters the network with a word input and character inputs: how strongly
the word itself, and the character n-grams in it, go with toxic documents.  The
network reads overlapping windows of ``WINDOW`` words; a document scores as its
worst window does.  It is trained here in numpy on a bounded sample of labelled
documents, whose inputs come from the labels of other folds than their own.

Only the text is read to score a document.  A null or wordless text is one window
without words.  Repeated rows get equal scores; without labelled documents of both
kinds every score is the share of toxic ones, or 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
WINDOW, STRIDE = 64, 48
GRAMS = (4, 5)
INPUTS, HIDDEN = 4, 8
FOLDS = 4
#: Labelled documents used for training, at most.
SAMPLE = 3000
EPOCHS, BATCH, RATE = 9, 64, 0.02
#: Windows scored at once, and words whose inputs a worker keeps.
WINDOWS_AT_ONCE = 2048
KEPT_WORDS = 400_000
#: Scores from here on call a document toxic; training places the best cut here.
THRESHOLD = 0.3


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def grams_of(word: str) -> set[str]:
    """Character n-grams of a word, its ends marked."""
    marked = f"<{word}>"
    return {marked[i:i + n] for n in GRAMS for i in range(max(1, len(marked) - n + 1))}


def strengths(toxic: np.ndarray, clean: np.ndarray, docs: Sequence[int]) -> np.ndarray:
    """How strongly each item goes with toxic documents.

    The log odds ratio over its standard error, from the numbers of toxic and clean
    documents that hold the item; 0 where they are few or the link is weak.
    """
    t, c = toxic + 0.5, clean + 0.5
    z = (np.log(t / c) - np.log((docs[1] + 1) / (docs[0] + 1))) / np.sqrt(1 / t + 1 / c)
    z = np.clip(z, -3, 8) / 3
    return np.where((toxic + clean < 3) | (np.abs(z) < 0.2), 0.0, z)


class Associations:
    """In how many toxic and clean documents of each fold words and n-grams occur."""

    def __init__(self, docs: Sequence[list[str]], toxic: np.ndarray):
        self.words = {word: i for i, word in enumerate(sorted(set().union(*docs)))}
        self.grams: dict[str, int] = {}
        parts = [[self.grams.setdefault(gram, len(self.grams)) for gram in sorted(grams_of(word))]
                 for word in self.words]
        self.parts = [np.array(part) for part in parts]
        self.docs = np.zeros((FOLDS, 2), int)
        self.in_words = np.zeros((FOLDS, 2, len(self.words)), np.int32)
        self.in_grams = np.zeros((FOLDS, 2, len(self.grams)), np.int32)
        self.ids = [np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)) for words in docs]
        for i, ids in enumerate(self.ids):
            at, held = (i % FOLDS, toxic[i]), np.unique(ids)
            self.docs[at] += 1
            self.in_words[at][held] += 1
            if len(held):
                self.in_grams[at][np.unique(np.concatenate([self.parts[word] for word in held]))] += 1

    def measured(self, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Strengths of all words and of all n-grams, leaving out one fold."""
        folds = [fold for fold in range(FOLDS) if fold != without]
        docs = self.docs[folds].sum(0)
        return tuple(strengths(*counts[folds].sum(0)[::-1], docs) for counts in (self.in_words, self.in_grams))

    def table(self, without: int) -> np.ndarray:
        """The inputs of each word, as :class:`WordInputs` would give them."""
        words, grams = self.measured(without)
        starts = np.cumsum([0, *map(len, self.parts[:-1])])
        each = grams[np.concatenate(self.parts)]
        return np.stack([words, np.maximum.reduceat(each, starts),
                         np.add.reduceat(each, starts) / [*map(len, self.parts)],
                         np.ones(len(words))], 1).astype(np.float32)


class WordInputs:
    """The network's inputs for each word, worked out once per word."""

    def __init__(self, seen: Associations):
        self.words, self.grams = ({name: float(z) for name, z in zip(names, measured) if z} for names, measured
                                  in zip((seen.words, seen.grams), seen.measured()))
        self._reset()

    def _reset(self) -> None:
        self.ids: dict[str, int] = {"": 0}
        self.rows = np.zeros((1 << 16, INPUTS), np.float32)

    def __getstate__(self):
        return {"words": self.words, "grams": self.grams}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._reset()

    def encode(self, words: Sequence[str]) -> np.ndarray:
        """A number for each word; row ``n`` of :meth:`table` has the inputs of word ``n``."""
        ids = self.ids
        new = set(words).difference(ids)
        while len(ids) + len(new) > len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        rows, first = [], len(ids)
        for word in new:
            strong = [self.grams.get(gram, 0.0) for gram in grams_of(word)]
            rows.append((self.words.get(word, 0.0), max(strong), sum(strong) / len(strong), 1.0))
            ids[word] = len(ids)
        if rows:
            self.rows[first:len(ids)] = rows
        return np.fromiter(map(ids.__getitem__, words), np.int32, len(words))

    def table(self) -> np.ndarray:
        return self.rows[:len(self.ids)]

    def forget(self) -> None:
        """Start anew once too many words are kept."""
        if len(self.ids) > KEPT_WORDS:
            self._reset()


def windows_of(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows over all words, the last one flush with the end; 0 pads."""
    if len(ids) <= WINDOW:
        return np.pad(ids, (0, WINDOW - len(ids)))[None]
    starts = np.append(np.arange(0, len(ids) - WINDOW, STRIDE), len(ids) - WINDOW)
    return ids[starts[:, None] + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """A small bidirectional GRU with attention pooling and one output."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        shapes = {"x0": (INPUTS, 3 * HIDDEN), "x1": (INPUTS, 3 * HIDDEN), "u0": (HIDDEN, 3 * HIDDEN),
                  "u1": (HIDDEN, 3 * HIDDEN), "b0": (3 * HIDDEN,), "b1": (3 * HIDDEN,),
                  "look": (2 * HIDDEN, HIDDEN), "focus": (HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        self.p = {name: (draw.standard_normal(shape) * (0 if name in ("b0", "b1", "bias") else 0.4)
                         ).astype(np.float32) for name, shape in shapes.items()}

    def forward(self, table: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """A logit per window.  ``keep`` collects what :meth:`gradients` needs."""
        p, n, h3 = self.p, len(windows), HIDDEN
        present = (windows > 0).astype(np.float32).T[:, :, None]
        used, windows = np.unique(windows, return_inverse=True)
        table, windows = table[used], windows.reshape(n, WINDOW)
        full = bool(present.all())
        states = np.empty((WINDOW, n, 2 * HIDDEN), np.float32)
        steps = {}
        for way, order in enumerate((range(WINDOW), range(WINDOW - 1, -1, -1))):
            gates_in = table @ p[f"x{way}"] + p[f"b{way}"]
            h, u = np.zeros((n, HIDDEN), np.float32), p[f"u{way}"]
            for t in order:
                x, hu = gates_in[windows[:, t]], h @ u
                zr = _sigmoid(x[:, :2 * h3] + hu[:, :2 * h3])
                z, r = zr[:, :h3], zr[:, h3:]
                new = np.tanh(x[:, 2 * h3:] + r * hu[:, 2 * h3:])
                after = new + z * (h - new)
                if not full:
                    after = h + present[t] * (after - h)
                if keep is not None:
                    steps[way, t] = (h, z, r, new, hu[:, 2 * h3:])
                h = states[t, :, way * h3:(way + 1) * h3] = after
        seen = np.tanh(states @ p["look"])
        weight = np.exp(seen @ p["focus"]) * present[:, :, 0]
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = (weight[:, :, None] * states).sum(0)
        if keep is not None:
            keep += [table, windows, present, states, steps, seen, weight, pooled]
        return pooled @ p["out"] + p["bias"]

    def gradients(self, kept: list, d_logit: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its derivative for each window's logit."""
        table, windows, present, states, steps, seen, weight, pooled = kept
        p, h3 = self.p, HIDDEN
        g = {name: np.zeros_like(value) for name, value in p.items()}
        g["out"], g["bias"] = pooled.T @ d_logit, d_logit.sum(keepdims=True)
        d_pooled = d_logit[:, None] * p["out"]
        d_states = weight[:, :, None] * d_pooled
        d_weight = (states * d_pooled).sum(2)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        g["focus"] = np.einsum("tn,tnh->h", d_score, seen)
        d_look = d_score[:, :, None] * p["focus"] * (1 - seen ** 2)
        g["look"] = np.einsum("tns,tnh->sh", states, d_look)
        d_states += d_look @ p["look"].T
        for way, order in enumerate((range(WINDOW - 1, -1, -1), range(WINDOW))):
            d_h, u = np.zeros((len(windows), HIDDEN), np.float32), p[f"u{way}"]
            for t in order:
                h, z, r, new, hn = steps[way, t]
                d_h = d_h + d_states[t, :, way * h3:(way + 1) * h3]
                d_after = d_h * present[t]
                d_new = d_after * (1 - z) * (1 - new ** 2)
                d_z = d_after * (h - new) * z * (1 - z)
                d_r = d_new * hn * r * (1 - r)
                d_in = np.concatenate([d_z, d_r, d_new], 1)
                d_hu = np.concatenate([d_z, d_r, d_new * r], 1)
                g[f"u{way}"] += h.T @ d_hu
                g[f"x{way}"] += table[windows[:, t]].T @ d_in
                g[f"b{way}"] += d_in.sum(0)
                d_h = d_h * (1 - present[t]) + d_after * z + d_hu @ u.T
        return g


def best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut between sorted logits above which the F1 score is highest."""
    order = np.argsort(-logits, kind="stable")
    ranked = logits[order]
    hits = np.cumsum(toxic[order])
    at = int(np.argmax(2 * hits / (np.arange(1, len(hits) + 1) + toxic.sum())))
    return float(ranked[at:at + 2].mean())


class ToxicityModel:
    """Trained on ``(text, toxic)`` pairs; scores texts."""

    def __init__(self, texts: Sequence[str | None], toxic: Sequence[int], seed: int = 0):
        toxic = np.array(toxic, int)
        self.share = float(toxic.mean()) if len(toxic) else 0.0
        self.inputs, self.network = None, Network(seed)
        seen = Associations([words_of(text) for text in texts], toxic)
        if 0 < self.share < 1 and seen.words:
            self._train(seen, toxic.astype(np.float32), seed)
            self.inputs = WordInputs(seen)

    def _train(self, seen: Associations, toxic: np.ndarray, seed: int) -> None:
        docs, size = seen.ids, len(seen.words)
        table = np.concatenate([np.zeros((1, INPUTS), np.float32), *map(seen.table, range(FOLDS))])
        windows = [windows_of(ids + 1 + size * (i % FOLDS)) for i, ids in enumerate(docs)]
        bounds = np.cumsum([0, *map(len, windows)])
        every = np.concatenate(windows)

        p = self.network.p
        p["bias"][:] = np.log(self.share / (1 - self.share))
        first = {name: np.zeros_like(v) for name, v in p.items()}
        second = {name: np.zeros_like(v) for name, v in p.items()}
        draw, step = np.random.default_rng(seed), 0
        total = EPOCHS * -(-len(docs) // BATCH)
        for epoch in range(EPOCHS):
            if epoch % 3 == 0:
                logits = self._logits(table, every)
                worst = np.array([a + np.argmax(logits[a:b]) for a, b in zip(bounds, bounds[1:])])
            order = draw.permutation(len(docs))
            for start in range(0, len(docs), BATCH):
                rows, kept = order[start:start + BATCH], []
                logit = self.network.forward(table, every[worst[rows]], kept)
                slope = (_sigmoid(logit) - toxic[rows]) / len(rows)
                grads = self.network.gradients(kept, slope.astype(np.float32))
                step += 1
                rate = RATE * (1 - 0.9 * step / total)
                norm = np.sqrt(sum((g ** 2).sum() for g in grads.values()))
                for name, g in grads.items():
                    g = g / max(1.0, norm)
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.99 * second[name] + 0.01 * g ** 2
                    p[name] -= (rate * first[name] / (1 - 0.9 ** step) / (
                        np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)

        logits = self._logits(table, every)
        worst = np.maximum.reduceat(logits, bounds[:-1])
        p["bias"] += np.log(THRESHOLD / (1 - THRESHOLD)) - best_cut(worst, toxic)

    def _logits(self, table: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.network.forward(table, windows[i:i + WINDOWS_AT_ONCE])
                               for i in range(0, len(windows), WINDOWS_AT_ONCE)])

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        if self.inputs is None or not len(texts):
            return np.full(len(texts), self.share)
        windows = [windows_of(self.inputs.encode(words_of(text))) for text in texts]
        logits = self._logits(self.inputs.table(), np.concatenate(windows))
        self.inputs.forget()
        return _sigmoid(np.maximum.reduceat(logits, np.cumsum([0, *map(len, windows[:-1])])).astype(float))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on at most ``sample`` labelled documents for which ``learn_from`` holds.

    ``labels`` has ``doc_id`` and ``toxic``; the sample is the same on each run.
    """
    known = (labels.where("toxic in (0, 1)").where(learn_from).select("doc_id", "toxic").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).toPandas()
            .sort_values(["doc_id", "toxic"]))
    return ToxicityModel(rows["text"].where(rows["text"].notna(), None).tolist(), rows["toxic"].tolist())


def toxicity_scores(docs: DataFrame, model: ToxicityModel, texts_at_once: int = 500) -> DataFrame:
    """``docs`` with a ``toxicity`` from 0 to 1; the whole text counts."""
    names, place = docs.columns, docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), texts_at_once):
                part = batch.slice(start, texts_at_once)
                scores = shared.value.scores(part.column(place).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())],
                                                 [*names, "toxicity"])

    return docs.mapInArrow(of, docs.select("*", F.lit(0.0).alias("toxicity")).schema)
