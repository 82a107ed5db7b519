"""Near-duplicates against comparisons of all pairs, on made-up texts."""

from __future__ import annotations

from collections import Counter

import numpy as np

from shelfspark.llm import near_dup
from shelfspark.llm.shingles import in_groups, shingles


def test_long_texts_whose_short_hashes_collide(spark):
    """Among 20,000 shingles, two agree in 32 bits of their hashes."""
    words = [f"w47x{k}" for k in range(20_000)]
    texts = [words, words[:-10] + [f"end{k}" for k in range(10)], [f"start{k}" for k in range(10)] + words[10:]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    profiles = near_dup.text_profiles(docs, near_dup.shingle_weights(docs)).collect()
    sizes = [len(np.unique(np.frombuffer(r.hashes, "<u4"))) for r in profiles]
    assert sizes == [len(r.hashes) // 4 for r in profiles] and min(sizes) < 19_996
    assert {r.class_id for r in near_dup.near_duplicates(docs).collect()} == {0}


def weighted(text: str, weights: np.ndarray) -> dict[int, float]:
    _, hashes, times = shingles([text.encode()], near_dup.WORDS)
    return {int(h): (1 + np.log(t)) * float(weights[int(h) % near_dup.SLOTS]) for h, t in zip(hashes, times)}


def similarity(a: dict[int, float], b: dict[int, float]) -> float:
    both = sum(min(a[h], b[h]) for h in a.keys() & b.keys())
    return both / (sum(a.values()) + sum(b.values()) - both)


def test_classes_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(11)
    texts = []
    for family in range(12):
        base = [f"f{family}w{rng.integers(400)}" for _ in range(rng.integers(6, 200))]
        for _ in range(8):
            texts.append(" ".join(f"new{rng.integers(10**6)}" if rng.random() < 0.02 else w for w in base))
    texts += [None, "", "one", "one", "  one\n"]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    weights = near_dup.shingle_weights(docs)
    profiles = [weighted(t or "", weights) for t in texts]
    parent = list(range(len(texts)))
    sure = True
    for a in range(len(texts)):
        for b in range(a):
            s = similarity(profiles[a], profiles[b])
            sure &= abs(s - near_dup.SIMILARITY) > 1e-4
            if s >= near_dup.SIMILARITY:
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    assert sure
    got = {r.doc_id: r.class_id for r in near_dup.near_duplicates(docs).collect()}
    assert got == dict(enumerate(parent))
    assert 20 < len(Counter(parent)) < 90


def test_pairs_just_similar_enough_share_a_band(spark):
    """Edits of a common text that leave a weighted similarity of about 0.8, the hardest case for sampling."""
    rng, base = np.random.default_rng(12), [f"w{k}" for k in range(600)]
    rows = []
    for k in range(400):
        words = list(base)
        for j in rng.choice(120, 12, replace=False) * 5:
            words[j] = f"edit{k}x{j}"
        rows.append(" ".join(words))
    weights = np.full(near_dup.SLOTS, 1.25, np.float32)
    _, common, _ = shingles([" ".join(base).encode()], near_dup.WORDS)
    weights[(common % np.uint64(near_dup.SLOTS)).astype(int)] = 1
    near = [similarity(weighted(" ".join(base), weights), weighted(t, weights)) for t in rows]
    assert 0.79 < np.mean(near) < 0.83
    docs = spark.createDataFrame(enumerate([" ".join(base), *rows]), "doc_id long, text string")
    bands = {r.doc_id: r.bands for r in near_dup.sampled_bands(docs, weights).collect()}
    shared = [any(x == y for x, y in zip(bands[0], bands[k + 1])) for k in range(len(rows))]
    assert np.mean(shared) > 0.98


def test_groups_cover_all_texts():
    texts = [b"x" * n for n in (0, 5, 50, 0, 9)]
    assert [k for a, b in in_groups(texts, 10) for k in range(a, b)] == list(range(5))
