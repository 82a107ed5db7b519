"""The corpus pipeline's stages on documents with repeated rows, NULLs and clashing column names."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

# Made-up prose, long enough for the judge of quality.
PROSE = [" ".join(f"{a}{k} and the {b} went on to see it" for k in range(30)) + "." for a in ("river", "mountain", "garden", "harbour")
         for b in ("king", "child", "sailor")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "abc"[k % 3]) for k, t in enumerate(PROSE)]
    rows += [rows[0], rows[0], (None, PROSE[1], "a"), (None, PROSE[1].replace(" ", "\n\t", 3), None), (None, "a text of its own, without an id", "b")]
    rows += [(50, PROSE[2] + " The end.", "b"), (51, None, "a"), (52, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Columns with the names that the stages' own results have.
    return frame.withColumns({c: F.lit(7) for c in ("copies", "kept", "size", "document", "class_id", "keep_id", "rank")})


def texts(frame) -> Counter:
    return Counter(" ".join((r.text or "").split()) for r in frame.collect())


def test_exact_copies_leave_one_row(spark, docs):
    out = pipeline.distinct_documents(spark, docs, "")
    assert out.columns == docs.columns
    assert texts(out) == Counter({t: 1 for t in [*PROSE, PROSE[2] + " The end.", "a text of its own, without an id", ""]})


def test_near_copies_leave_one_row(spark, docs):
    out = pipeline.different_documents(spark, docs, "")
    assert out.columns == docs.columns
    left = texts(out)
    assert left.pop(PROSE[2], 0) + left.pop(PROSE[2] + " The end.", 0) == 1
    assert left == Counter({t: 1 for t in [*PROSE[:2], *PROSE[3:], "a text of its own, without an id", ""]})


def test_mix_takes_each_row_at_most_twice(spark, docs):
    out = pipeline.balanced_documents(spark, docs, "")
    assert out.columns == docs.columns
    given, taken = texts(docs), texts(out)
    assert all(taken[t] <= 2 * given[t] for t in taken)
    size = lambda of: sum(n * len(t.split()) for t, n in of.items())
    assert size(taken) == pytest.approx(1.5 * size(given), rel=0.35)


def test_stages_take_empty_tables(spark, docs):
    for stage in (pipeline.distinct_documents, pipeline.different_documents, pipeline.balanced_documents, pipeline.packed_sequences):
        assert stage(spark, docs.limit(0), "").isEmpty()


def test_whole_pipeline(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = pipeline.run(spark, base)
    ends = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert pieces.count() > 50 and ends.filter("n != end or n > 4096").isEmpty()
