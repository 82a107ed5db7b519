"""Quality rules that vote, weighed by weak supervision."""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
# Letters of scripts that put no blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]")
WINDOW = 8
STEPS = 200
# The vote of a rule that does not apply to a text.
NO_VOTE = 2

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_plain_words", "n_echoes",
            "n_distinct_words", "n_unspaced")


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words (a power of two) that the text has more than once.

    Equal windows get equal numbers: a window of 2, 4, 8 words is numbered by
    the pair of numbers of its halves, so no two different ones are confused.
    """
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    half = 1
    while half < window:
        pairs = ids[:-half] * (int(ids.max()) + 1) + ids[half:]
        _, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(ids):
            return 0
        half *= 2
    again = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[ids] > 1)
    np.add.at(again, starts, 1)
    np.add.at(again, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(again)))


def _measure(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    seen: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if line in seen:
            repeats += WORD.search(line) is not None
        seen.add(line)
    return (len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), repeats, repeated_words(words),
            sum(map(str.isalpha, words)), sum(map(eq, words, words[1:])), len(set(words)),
            0 if text.isascii() else len(UNSPACED.findall(text)))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules use, over each whole text.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``
    (``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier
    one); ``n_repeat_words`` (words in 8-word windows found more than once);
    ``n_plain_words`` (letters only); ``n_echoes`` (words equal to the one
    before); ``n_distinct_words``; ``n_unspaced`` (letters of scripts without
    blanks between words).
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_measure(t.as_py() or "") for t in batch.column(1)]
            columns = zip(*rows) if rows else [[] for _ in MEASURES]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             names=["doc_id", *MEASURES])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))


def _vote(value: Column, bad: Column, good: Column) -> Column:
    """-1 for bad, 1 for good, 0 for no opinion (also where the value is unknown)."""
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """What each rule says of a text, from its measures.

    Where over 30% of the letters belong to scripts without blanks between
    words, what looks like a word is a whole phrase, so rules on the shape of
    words do not apply: ``NO_VOTE``, which is no evidence for either side.
    """
    n = F.when(F.col("n_words") > 0, F.col("n_words"))
    share = lambda c: F.col(c) / n
    length = share("word_chars")
    shaped = lambda vote: F.when(F.col("n_unspaced") > 0.3 * F.col("word_chars"), NO_VOTE).otherwise(vote)
    return {
        "symbols": shaped(_vote(n, share("n_symbols") > 0.1, share("n_symbols") < 0.02)),
        "plain_words": shaped(_vote(n, share("n_plain_words") < 0.6, share("n_plain_words") > 0.7)),
        "echoes": _vote(n, share("n_echoes") > 0.1, share("n_echoes") < 0.02),
        "repeats": _vote(n, share("n_repeat_words") > 0.3, share("n_repeat_words") < 0.1),
        "variety": _vote(n, share("n_distinct_words") < 0.1, share("n_distinct_words") > 0.3),
        "dup_lines": _vote(n, F.col("n_dup_lines") > 0.1 * n, F.col("n_dup_lines") == 0),
        "word_length": shaped(_vote(n, (length < 2.5) | (length > 15), length.between(3, 12))),
    }


def rule_accuracies(votes: np.ndarray, counts: np.ndarray, prior: float = 0.9) -> np.ndarray:
    """The probability that a text is good, for each distinct row of ``votes`` (-1, 0, 1 or ``NO_VOTE``).

    Expectation-maximisation for the two classes: how often each rule says bad,
    nothing or good of good and of bad texts, given what the rules say together.
    It starts from the balance of votes, where one vote of bad outweighs six of
    good: rules look for different faults, and few texts have all.
    """
    said = votes[:, :, None] == np.array([-1, 0, 1])
    balance = np.log(prior / (1 - prior)) + (votes == 1).sum(1) - 6.0 * (votes < 0).sum(1)
    good = 1 / (1 + np.exp(-balance))
    for _ in range(STEPS):
        log = []
        for share in (good, 1 - good):
            weight = counts * share
            rates = (said * weight[:, None, None]).sum(0) + 0.5
            rates /= rates.sum(1, keepdims=True)  # of the texts that the rule applies to
            log.append(np.log(weight.sum() + 1) + (said * np.log(rates)).sum((1, 2)))
        new = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Judge every document by rules that vote, instead of demanding that it passes all.

    Returns the columns of ``text_measures``, ``quality`` (the probability that
    the text is good, given all rules' votes; see ``rule_accuracies``),
    ``base_failed`` (under 20 words, or over 30% of them repeated) and ``kept``
    (not ``base_failed``, and ``quality`` at least ``least``).

    Accuracies are learned from the votes on all documents.  Only the number of
    documents for each combination of votes comes to the driver: with seven
    rules, 2,268 rows at most.  Documents are measured once and the measures
    stored.  NULL and empty texts get no votes and fail the base rules.  Repeated
    rows count each and get equal results.
    """
    checkpoint_root(docs.sparkSession)
    rules = rule_votes()
    voted = text_measures(docs).checkpoint().withColumn("votes", F.array(*rules.values()))
    patterns = voted.groupBy("votes").count().collect()
    known = sorted((tuple(r["votes"]), r["count"]) for r in patterns)
    good = rule_accuracies(np.array([v for v, _ in known]), np.array([c for _, c in known], float)) if known else []
    table = docs.sparkSession.createDataFrame([(list(v), float(g)) for (v, _), g in zip(known, good)],
                                              "votes array<int>, quality double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = voted.join(F.broadcast(table), "votes").drop("votes").withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
