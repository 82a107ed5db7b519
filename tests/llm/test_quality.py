"""The line classifier against all labellings, long texts, pages without blanks, and repeated licence notices."""

from __future__ import annotations

import time
from itertools import product

import numpy as np
import pytest

from shelfspark.llm import licenses
from shelfspark.llm.quality_crf import N_FEATURES, Lines, score_quality, train_quality_field
from shelfspark.llm.quality_rules import judge_quality

# Made-up texts of one to five lines, some without words.
TEXTS = ["one line of plain words", "a b\n\n### $$ %%\nc c c c", "", "x\ny\nz\n&&&\nlast line here", " \n\t\n"]


@pytest.fixture(scope="module")
def field():
    rng = np.random.default_rng(5)
    return rng.normal(0, 0.7, 3 * N_FEATURES), rng.normal(0, 1, (2, 2))


def test_scores_equal_weighing_all_labellings(field):
    weights, links = field
    own = np.split(weights, 3)
    lines = Lines(TEXTS)
    marginals, pairs = lines.marginals(weights, links)
    for k, score in enumerate(lines.scores(weights, links)):
        a, n = lines.starts[k], lines.counts[k]
        features = np.concatenate([np.zeros((1, N_FEATURES)), lines.features[a:a + n], np.zeros((1, N_FEATURES))])
        energy = features[1:-1] @ own[0] + features[:-2] @ own[1] + features[2:] @ own[2]
        total, good, both = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in product([0, 1], repeat=int(n)):
            weight = np.exp(np.dot(labels, energy) + sum(links[x, y] for x, y in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * np.array(labels)
            for x, y in zip(labels, labels[1:]):
                both[x, y] += weight
        assert np.allclose(good / total, marginals[a:a + n], atol=1e-5) and np.allclose(both / total, pairs[k], atol=1e-4)
        assert np.isclose(score, np.average(good / total, weights=lines.sizes[a:a + n]), atol=1e-5)


def test_slope_is_that_of_the_features(field):
    lines = Lines(TEXTS)
    errors = np.random.default_rng(6).normal(size=len(lines.features))
    step = 1e-2 * np.eye(3 * N_FEATURES)
    logit = lambda w: np.log(lines.good_alone(w) / (1 - lines.good_alone(w)))
    want = [(errors @ (logit(field[0] + s) - logit(field[0] - s))) / 2e-2 for s in step]
    assert np.allclose(lines.slope(errors), want, atol=1e-2)


def test_a_text_of_a_million_lines(field):
    """It takes seconds, and its score is that of its repeated lines."""
    began = time.monotonic()
    score, = Lines(["some words\n" * 1_000_000]).scores(*field)
    assert time.monotonic() - began < 30
    assert np.isclose(score, Lines(["some words\n" * 1000]).scores(*field)[0], atol=0.01)


def test_long_documents_do_not_train(spark):
    """Made-up documents: the good ones are prose, the long one has a wrong label and would outweigh them."""
    rows = [(k, "plain words in a line\n" * 4 if k % 2 else "## $$ %% 1 2\n" * 4, k % 2) for k in range(40)]
    rows.append((99, "## $$ %% 1 2\n" * 10_000, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, train_quality_field(docs.drop("quality"), docs.drop("text"))).collect()}
    assert len(scores) == 41 and scores[1] > 0.9 and scores[0] < 0.1 and scores[99] < 0.1


def test_rules_accept_text_without_blanks(spark):
    """A made-up Chinese page of different lines is judged like prose; one line over and over is not."""
    rng = np.random.default_rng(7)
    letters = [chr(c) for c in range(0x4E00, 0x4F00)]
    line = lambda: "".join(rng.choice(letters, 30)) + "，" + "".join(rng.choice(letters, 12)) + "。"
    word = lambda: "".join(rng.choice(list("aeionrst"), rng.integers(2, 9)))
    prose = [" ".join(word() for _ in range(80)) + "." for _ in range(40)]
    texts = prose + ["\n".join(line() for _ in range(61)), "\n".join([line()] * 61)] + [" ".join(word() + "&&&" for _ in range(80)) for _ in range(4)]
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect() if r.kept}
    assert kept == set(range(41))


def test_every_place_of_a_notice_counts(spark):
    notice, more = "Licensed under the Example Public License, version 9.", "See: Licensed under the Example Public License, version 9."
    texts = ["\n".join(["Chapter.", notice] * 3), notice, f"{notice}\nBetween them.\n{more}\nAnd then.\n{notice}", "Nothing."]
    found = licenses.scan_licenses(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), {"Example": notice}).collect()
    assert {r.doc_id: r.n_passages for r in found} == {0: 3, 1: 1, 2: 3}
