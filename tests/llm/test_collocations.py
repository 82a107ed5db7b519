"""Collocations against plain counting, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import collocations as mining


def counted(rows, longest, least, most, absorbed):
    f, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, n in f.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= absorbed * a and any(q[k:k + len(p)] == p for k in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_up_texts():
    rng, rows = np.random.default_rng(6), []
    words = ["Été", "new", "York", "NEW", "of", "the", "語", "a-b", "x" * 5000, "city", "'s"]
    for k in range(400):
        chosen = rng.choice(words, rng.integers(0, 40), p=[0.1] * 8 + [0.02, 0.1, 0.08])
        gaps = rng.choice([" ", "  ", "\t", ". ", "\n", ","], len(chosen), p=[0.6, 0.1, 0.1, 0.1, 0.05, 0.05])
        rows.append(("".join(w + g for w, g in zip(chosen, gaps)), ["en", "fr", None, "und"][k % 4 if k % 3 else 0]))
    return rows + [(None, "en"), ("", None), (" . ", "zz"), *[("same row again", "en")] * 12]


@pytest.mark.parametrize("longest, most, absorbed, bits", [(3, 2000, 50, 64), (4, 20, 90, 64), (3, 2000, 50, 7)])
def test_equal_to_plain_counting(spark, longest, most, absorbed, bits):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit(3)).repartition(5).cache()
    got = mining.collocations(docs, longest, 10, most, absorbed, bits).collect()
    want = counted(rows, longest, 10, most, absorbed)
    assert len(want) > 20 and sorted(map(tuple, got)) == want


def test_short_fingerprints_collide(spark):
    texts = spark.createDataFrame([(0, "en", " ".join(f"w{k % 300}" for k in range(3000)))], "row long, lang string, text string")
    counted = mining.count_grams(texts, 1, None, 7)
    assert counted.filter("low != high").count() > 50
    by_text = mining.counted_by_text(texts, counted.filter("low != high"), 1, 7)
    assert {r.n for r in by_text.collect()} == {10} and by_text.count() > 200


def test_empty_table(spark):
    assert mining.collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()
