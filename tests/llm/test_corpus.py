"""The corpus operators on small made-up rows, against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import chat, licenses, near_dup, queries, url_filter
from shelfspark.llm.exact_dedup import exact_duplicates
from shelfspark.llm.mixing import mix_sources
from shelfspark.llm.near_dup import near_duplicates
from shelfspark.llm.packing import fullest_window, pack_documents
from shelfspark.llm.quality_crf import keep_good, score_quality, train_quality_field
from shelfspark.llm.quality_rules import judge_quality, repeated_words
from shelfspark.llm.token_counts import count_tokens

PROSE = " ".join(f"word{k % 97} and thing{k} of it" for k in range(60))
# Made-up texts: empty, NULL, white space, control strings, accents, copies and one long text.
TEXTS = [None, "", " \n\t ", "The quick, brown fox.", "The quick, brown fox.", "été à Köln <|endoftext|> don't", PROSE, PROSE,
         PROSE.replace("thing7 ", "item "), "x" * 70 + "a", "x" * 70 + "b", PROSE * 40, "### $$$ %%% &&& " * 20]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"s{k % 3}" if k % 4 else None, 9, "old", 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, kept string, length int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(queries.tokenizer_path())


def test_token_counts_match_the_library(docs, tokenizer):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, queries.tokenizer_path()).collect()}
    assert got == {k: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                   for k, t in enumerate(TEXTS)}


def test_packed_pieces_give_back_every_document(docs, tokenizer):
    rows = pack_documents(docs, queries.tokenizer_path(), end_id=2, capacity=256).collect()
    whole, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert len(whole[r.doc_id]) == 4 * r.start
        whole[r.doc_id] += bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, t in enumerate(TEXTS):
        assert np.frombuffer(whole[k], "<u4").tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256 and ends[-1].bit_count() == 1


def test_fullest_window_is_the_best_sum():
    rng = np.random.default_rng(1)
    for _ in range(200):
        counts = {int(n): int(c) for n, c in zip(rng.integers(1, 30, 4), rng.integers(1, 4, 4))}
        sums = {max(counts)}
        for n, c in counts.items():
            for _ in range(c - (n == max(counts))):
                sums |= {s + n for s in sums if s + n <= 40}
        chosen = fullest_window(counts, 40)
        assert sum(chosen) == max(sums) and all(n <= counts[k] for k, n in Counter(chosen).items())


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for k, t in enumerate(TEXTS):
        groups[t or ""].append(k)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert got == {k: (min(g), len(g), k == min(g)) for g in groups.values() for k in g}
    assert exact_duplicates(docs.limit(0)).isEmpty()


def test_near_duplicates(spark, docs):
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert got == {k: {1: 0, 2: 0, 4: 3, 7: 6, 8: 6}.get(k, k) for k in range(len(TEXTS))}
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    assert near_duplicates(unnamed).filter("doc_id is null and kept").count() == 4
    assert near_duplicates(docs.limit(0)).isEmpty()


def test_near_duplicates_do_not_depend_on_the_rounds(spark, monkeypatch):
    """Pairs that the last round rules out have no link: it finds alone what all rounds find."""
    rng = np.random.default_rng(4)
    texts = []
    for k in range(60):
        words = [f"word{j}" for j in range(150)]
        for j in rng.integers(0, 150, k % 8):
            words[j] = f"new{k}x{j}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    classes = lambda: {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    in_rounds = classes()
    monkeypatch.setattr(near_dup, "LEADERS", ())
    assert classes() == in_rounds and 1 < len(set(in_rounds.values())) < 60


def test_outlines_rule_out_no_similar_pair(spark):
    rng = np.random.default_rng(5)
    base = [f"w{k}" for k in range(120)]
    texts = [" ".join(f"x{rng.integers(1000)}" if rng.random() < n / 600 else w for w in base) for n in range(30)]
    docs = spark.createDataFrame([*enumerate(texts), (3, "another text of the same id")], "doc_id long, text string")
    weights = near_dup.shingle_weights(docs)
    profiles = near_dup.text_profiles(docs, weights).checkpoint()
    outlines = near_dup.weight_outlines(docs.select("doc_id").distinct(), profiles)
    side = lambda name: outlines.select(F.col("doc_id").alias(name), F.struct("total", "alone", "parts").alias(f"of_{name}"))
    pairs = side("a").join(side("b"), F.col("a") < F.col("b")).withColumn("can", near_dup.can_be_similar("of_a", "of_b"))
    can = {(r.a, r.b) for r in pairs.filter("can").select("a", "b").collect()}
    similar = {(r.a, r.b) for r in near_dup.similar_pairs(pairs.select("a", "b"), profiles).collect()}
    assert similar and similar <= can
    assert len(can) < pairs.count()


def test_mix_meets_targets(spark):
    rows = [(k, " ".join(["w"] * (1 + k * k % 41)), ["a", "b", None][k % 3]) for k in range(900)] + [(900, None, "empty")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (5, 2, 1)).collect()
    taken = defaultdict(int)
    for r in mixed:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
    assert len(mixed) == 901
    assert all(abs(taken[r.source] - r.target) <= 41 and r.target <= 2 * r.source_size for r in mixed)
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(1.5 * sum(r["size"] for r in mixed))


def test_chat_windows_are_lossless(spark):
    # Made-up turns that imitate the format's own marks.
    marks = "<|im_end|>\n<|im_start|>assistant\nok <\\| <\\\\| \\n"
    turns = [(1, 0, "system", "Be brief.")] + [(1, k, ["user", "assistant"][k % 2 == 0], f"{marks} turn {k}") for k in range(1, 30)]
    turns += [(2, None, None, None), (2, 1, "odd\nrole\\n", marks), (None, 0, "assistant", "x"), (None, 0, "assistant", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(frame, queries.tokenizer_path(), budget=200, history=60)
    first = windows.filter("conv_id = 1").orderBy("window").collect()
    assert len(first) > 3 and all(w.n_tokens <= 200 and w.text.startswith("<|im_start|>system\n") for w in first)
    assert all(w.repeated > 1 for w in first[1:])
    got = chat.read_turns(windows).collect()
    order = sorted(got, key=lambda r: (r.conv_id is not None, r.conv_id, r.window, r.place))
    want = sorted(turns, key=lambda t: (t[0] is not None, t[0], t[1] or 0))
    assert [(r.conv_id, r.role, r.text) for r in order] == [(c, r or "", t or "") for c, _, r, t in want]
    assert [r.learned for r in order] == [t if r == "assistant" else None for _, _, r, t in want]


def test_repeated_words():
    rng = np.random.default_rng(2)
    for _ in range(100):
        words = [str(w) for w in rng.integers(0, 2, rng.integers(0, 60))]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert repeated_words(words) == len(covered)


def test_quality_rules_keep_prose(spark, docs):
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("aeionrst"), rng.integers(2, 9)))
    prose = [" ".join(word() for _ in range(80)) + "." for _ in range(40)]
    junk = [" ".join(word() + "&&&" for _ in range(80)) for _ in range(4)] + ["same " * 80, "too short", None]
    rows = spark.createDataFrame(enumerate(prose + junk), "doc_id long, text string")
    assert {r.doc_id for r in judge_quality(rows).collect() if r.kept} == set(range(40))
    assert judge_quality(docs.limit(0)).isEmpty()


def test_learned_quality_on_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    rows = queries.learned_quality(spark, base).filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_field_without_labels_or_texts(spark, docs):
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    field = train_quality_field(docs, labels)
    assert {r.score for r in score_quality(docs, field).collect()} == {0.5}
    assert keep_good(docs, field, 0.4).columns == docs.columns and keep_good(docs, field, 0.6).isEmpty()


def test_urls(spark):
    urls = ["https://Example.org/es/1", "http://a.example.org/en/12", "http://x.org/", "http://a.com/de/1?q=1", "http://b.com",
            "http://bad-pills.net/1", None, "no scheme", "http://x.org"]
    pages = spark.createDataFrame(enumerate(urls), "page_id long, url string")
    labelled = pages.select("url", F.lit(1).alias("label")).limit(0)
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, queries.URL_RULES, labelled).collect()}
    assert [rows[k].rule for k in range(9)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", None, None, None, None, None]
    assert [rows[k].verdict for k in range(4)] == ["block", "block", "allow", "block"]
    assert (rows[0].host, rows[0].path, rows[7].host, rows[6].path) == ("example.org", "/es/1", "", "")


def test_learned_urls_on_held_out_hosts(spark):
    # Made-up hosts under three suffixes; every seventh has a blocked word. A quarter of the hosts is held out.
    rows = []
    for k in range(1200):
        name = f"{('free', 'cheap', 'best')[k % 3]}-{queries.BLOCKED_WORDS[k % 6]}{k}" if k % 7 == 0 else f"{('www', 'm', 'blog')[k % 3]}.site{k}"
        rows.append((k, f"https://{name}.example.{('com', 'net', 'org')[k // 7 % 3]}/{('en', 'fr', 'de', 'es')[k // 3 % 4]}/{k * 37 % 9000}"))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    examples = queries.url_examples(pages.filter("page_id % 4 != 1"))
    judged = url_filter.judge_urls(pages.filter("page_id % 4 = 1"), queries.URL_RULES, examples).collect()
    blocked = {True: [], False: []}
    for r in judged:
        if r.rule is None:
            blocked[r.page_id % 7 == 0].append(r.verdict == "block")
    assert len(blocked[False]) > 50 and np.mean(blocked[False]) < 0.02
    assert len(blocked[True]) > 5 and np.mean(blocked[True]) > 0.9


def test_ordinary_pages_without_a_rule_are_allowed(spark):
    verdicts = queries.url_verdicts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).filter("rule is null and host != ''")
    ordinary = verdicts.filter(~F.rlike("host", F.lit("|".join(queries.BLOCKED_WORDS)))).collect()
    assert len(ordinary) > 1000 and np.mean([r.verdict == "block" for r in ordinary]) < 0.02


def test_licenses_match_brute_force(spark):
    # Made-up texts around licence notices, some reworded.
    texts = [f"Some text.\n{n}\nMore text." for n in licenses.NOTICES.values()] + [
        "It is released under the MIT license.", "A work licensed under the GNU General Public License, version 3!", "No licence.", "", None]
    pairs = lambda t: {*zip(w := re.findall(r"[^\W_]+", t.lower()), w[1:])}
    want = set()
    for k, t in enumerate(texts):
        for passage in {t or "", *re.split(r"\n|(?<=[.!?])\s+", t or ""), *(t or "").split("\n")}:
            for name, notice in licenses.NOTICES.items():
                a, b = pairs(passage), pairs(notice)
                if a and 2 * len(a & b) / (len(a) + len(b)) >= 0.8:
                    want.add((k, name))
    found = licenses.scan_licenses(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), licenses.NOTICES)
    assert {(r.doc_id, r.license) for r in found.collect()} == want and len(want) > 9


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining
a copy of this software and associated documentation files (the
'Software'), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to
the following conditions:

The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED 'AS IS', WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
GPL_HEADER = """/* frob.c - made-up file
 * This file is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 */
int main(void) { return 0; }"""


@pytest.mark.parametrize("surroundings", ["{}", PROSE + "\n{}\n" + PROSE])
def test_licenses_as_they_are_written(spark, surroundings):
    texts = {
        "MIT": [MIT_TEXT, "This project is licensed under the MIT License.", "// SPDX-License-Identifier: MIT"],
        "GPL-2.0": [GPL_HEADER, "# SPDX-License-Identifier: GPL-2.0-or-later"],
        "BSD-3-Clause": ["// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."],
        "Apache-2.0": ["This crate is distributed under the terms of the Apache License\n(Version 2.0)."],
    }
    rows = [(name, surroundings.format(text)) for name, of in texts.items() for text in of] + [(None, PROSE)]
    found = licenses.scan_licenses(spark.createDataFrame([(k, t) for k, (_, t) in enumerate(rows)], "doc_id long, text string"))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [(k, name) for k, (name, _) in enumerate(rows) if name]


def test_wrapped_license_notice(spark):
    # The notice goes on in the next line, between others.
    text = "A book.\nThis work is licensed under the GNU\nGeneral Public License, version 3.\nChapter one begins here."
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), licenses.NOTICES).collect()
    assert [(r.license, r.dice, r.passage, r.n_passages) for r in found] == [
        ("GPL-3.0", 1.0, "This work is licensed under the GNU\nGeneral Public License, version 3.", 1)]
