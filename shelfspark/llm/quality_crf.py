"""A learned judge of document quality: a conditional random field over lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.shingles import in_groups

# Labelled documents that the field is trained on, at most; chosen by a hash of their ids.
TRAINING_DOCUMENTS = 4000
# Lines that these have together, at most, where every 250 characters count as one more.
TRAINING_LINES = 500_000
STEPS = 150
SYMBOLS = re.compile(r"[#*$%&|<>@{}=\\^~_]")
# Where each measure of a line is cut into steps; a line has one feature for each step it reaches.
CUTS = {
    "symbols a word": (0.02, 0.1, 0.3, 0.6), "words of letters": (0.2, 0.4, 0.6, 0.8),
    "words like the one before": (0.02, 0.1, 0.3), "distinct words": (0.2, 0.4, 0.6, 0.8),
    "letters a word": (2.5, 4.0, 7.0, 12.0), "words": (2, 5, 15, 60)}
N_FEATURES = 1 + sum(map(len, CUTS.values()))


def line_measures(line: str) -> tuple[float, ...]:
    """The measures of ``CUTS`` for a line that has words."""
    words = line.split()
    n = len(words) or 1
    return (len(SYMBOLS.findall(line)) / n, sum(map(str.isalpha, words)) / n, sum(map(eq, words, words[1:])) / n,
            len(set(words)) / n, len(line) / n - 1, n)


class Lines:
    """The features of the lines of many texts, one byte each.

    Lines without words are left out; a text that has no others is one line.  A
    line is judged by its own features and those of the lines before and after.
    """

    def __init__(self, texts: list[str]):
        self.counts, sizes, tables = np.zeros(len(texts), np.int64), [], []
        for k, text in enumerate(texts):
            lines = [x for x in text.split("\n") if x and not x.isspace()] or [""]
            self.counts[k] = len(lines)
            sizes.append(np.fromiter(map(len, lines), float, len(lines)))
            table = np.fromiter(chain.from_iterable(map(line_measures, lines)), float, len(lines) * len(CUTS)).reshape(-1, len(CUTS))
            tables.append(np.concatenate([np.ones((len(lines), 1), bool)] + [
                table[:, m, None] >= np.array(cuts) for m, cuts in enumerate(CUTS.values())], axis=1))
        self.features = np.concatenate(tables or [np.ones((0, N_FEATURES), bool)])
        self.starts = np.cumsum(self.counts) - self.counts
        self.sizes = np.maximum(1, np.concatenate(sizes or [np.zeros(0)]))

    def of_line_before(self, values: np.ndarray) -> np.ndarray:
        """For each line the value of the line before it, 0 for a text's first."""
        values = np.roll(values, 1)
        values[self.starts] = 0
        return values

    def of_line_after(self, values: np.ndarray) -> np.ndarray:
        values = np.roll(values, -1)
        values[self.starts + self.counts - 1] = 0
        return values

    def good_alone(self, weights: np.ndarray) -> np.ndarray:
        """Each line's probability of being good by its features, whatever the labels around it."""
        own, before, after = (self.features @ w.astype(np.float32) for w in weights.reshape(3, -1))
        total = own + self.of_line_before(before) + self.of_line_after(after)
        return 1 / (1 + np.exp(-np.clip(total.astype(float), -30, 30)))

    def slope(self, errors: np.ndarray) -> np.ndarray:
        """How the sum of the lines' ``errors`` changes with each weight."""
        return np.concatenate([e @ self.features for e in (errors, self.of_line_after(errors), self.of_line_before(errors))])

    def marginals(self, weights: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and each text's expected number of label pairs.

        Forward and backward passes run over all texts at once, longest first,
        so the texts that still have a line at some place are the first ones.
        """
        good = self.good_alone(weights)
        emit, pair = np.stack([1 - good, good], 1), np.exp(links)
        order = np.argsort(-self.counts, kind="stable")
        starts, counts = self.starts[order], self.counts[order]
        alive = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), "left")
        forward, backward = emit.copy(), np.ones_like(emit)
        expected = np.zeros((len(counts), 2, 2))
        for t in range(1, len(alive)):
            at = starts[:alive[t]] + t
            step = (forward[at - 1] @ pair) * emit[at]
            forward[at] = step / step.sum(1, keepdims=True)
        for t in range(len(alive) - 1, 0, -1):
            at = starts[:alive[t]] + t
            ahead = emit[at] * backward[at]
            both = forward[at - 1][:, :, None] * pair * ahead[:, None, :]
            expected[:alive[t]] += both / both.sum((1, 2), keepdims=True)
            step = ahead @ pair.T
            backward[at - 1] = step / step.sum(1, keepdims=True)
        both = forward * backward
        out = np.zeros_like(expected)
        out[order] = expected
        return both[:, 1] / both.sum(1), out

    def scores(self, weights: np.ndarray, links: np.ndarray) -> np.ndarray:
        """Each text's share of good lines, by length."""
        alone = self.good_alone(weights)
        good = np.concatenate([smoothed(alone[a:a + n].tolist(), links) for a, n in zip(self.starts, self.counts)])
        return np.add.reduceat(good * self.sizes, self.starts) / np.add.reduceat(self.sizes, self.starts)


def smoothed(alone: list[float], links: np.ndarray) -> list[float]:
    """The probability of being good of each line of one text, given all its lines.

    The same as ``Lines.marginals``, which is made for many texts of like
    length; this takes a text of a million lines as fast as as many short ones.
    """
    (bad_bad, bad_good), (good_bad, good_good) = np.exp(links).tolist()
    state, forward = 0.5, []
    for k, own in enumerate(alone):
        if k:
            good = (state * good_good + (1 - state) * bad_good) * own
            state = good / (good + (state * good_bad + (1 - state) * bad_bad) * (1 - own))
        else:
            state = own
        forward.append(state)
    ahead = 0.5
    for k in range(len(alone) - 1, -1, -1):
        own, good = alone[k], forward[k] * ahead
        forward[k] = good / (good + (1 - forward[k]) * (1 - ahead))
        good, bad = own * ahead, (1 - own) * (1 - ahead)
        good, bad = good_good * good + good_bad * bad, bad_good * good + bad_bad * bad
        ahead = good / (good + bad)
    return forward


def fit(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of the four pairs of labels, by gradient ascent (Adam).

    Every line of a text has the text's label, and every text counts the same.
    """
    lines = Lines(texts)
    share = 1 / lines.counts
    label, per_line = np.repeat(labels, lines.counts), np.repeat(share, lines.counts)
    seen = np.zeros((len(texts), 2, 2))
    seen[np.arange(len(texts)), labels, labels] = lines.counts - 1
    values = np.zeros(3 * N_FEATURES + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        good, pairs = lines.marginals(values[:-4], values[-4:].reshape(2, 2))
        slope = np.concatenate([lines.slope((label - good) * per_line),
                                ((seen - pairs) * share[:, None, None]).sum(0).ravel()]) / len(texts) - 1e-4 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:-4], values[-4:].reshape(2, 2)


def train_quality_field(docs: DataFrame, labels: DataFrame,
                        most: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Train the field on documents with a label: ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    At most ``most`` labelled documents are used, those whose ids have the
    smallest hashes, and of these as many as have ``TRAINING_LINES`` together;
    one task reads them.  A document with over a hundredth of that is left out,
    so that no long one takes the place of all others.  Labels that are NULL or
    without a document are left out.  Without any, all texts score one half.
    """
    chosen = (labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    cost = F.regexp_count("text", F.lit("\n")) + 1 + F.length("text") / 250
    rows = rows.withColumn("lines", cost).filter(F.col("lines") <= TRAINING_LINES / 100)
    together = F.sum("lines").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "text"))
    rows = rows.withColumn("lines", together).filter(F.col("lines") <= TRAINING_LINES)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            found += batch.column(1).to_pylist()
        if texts:
            weights, links = fit(texts, np.array(found, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([[*weights, *links.ravel()]])], names=["weights"])

    first = (rows.select("text", F.col("quality").cast("long")).repartition(1)
                 .mapInArrow(train, "weights array<double>").first())
    values = np.array(first[0]) if first else np.zeros(3 * N_FEATURES + 4)
    return values[:-4], values[-4:].reshape(2, 2)


def _scores(column: pa.Array, field: tuple[np.ndarray, np.ndarray]) -> list[float]:
    """Scores of all texts of a column, taken in groups of limited length."""
    texts = [t or "" for t in column.to_pylist()]
    return [float(s) for a, b in in_groups(texts) for s in Lines(texts[a:b]).scores(*field)]


def score_quality(docs: DataFrame, field: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score``: how much of each whole text is good, from 0 to 1.

    The field gives every line its probability of being good, in view of the
    lines around it; the score is their mean, weighted by length.  A NULL text
    is empty, and an empty text is scored as one empty line.  Repeated rows and
    NULL ids give a row each.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), field), pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def keep_good(docs: DataFrame, field: tuple[np.ndarray, np.ndarray], least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns and no shuffle."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([score >= least for score in _scores(batch.column(at), field)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
