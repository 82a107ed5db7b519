"""Finding licence notices in texts by their word pairs."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICE = 0.8
# Notices as they stand in documents, by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This program is free software; you can redistribute it under the terms of the GNU General Public "
               "License, version 2.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

# How licences are called after "under the" or "terms of the".
TITLES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD License", "New BSD License"],
    "ISC": ["ISC License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2 license"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3 license"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
}
SPDX = {
    **{name: [name] for name in [*TITLES, "CC0-1.0", "Unlicense"] if "GPL" not in name},
    **{name: [name, f"{name}-only", f"{name}-or-later", f"{name}+"] for name in TITLES if "GPL" in name},
}
_GNU_HEADER = ("{it} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General Public "
               "License as published by the Free Software Foundation; either version {version} of the License, or (at your "
               "option) any later version. ")
_GNU_WARRANTY = ("{it} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
                 "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License "
                 "for more details.")
_GNU = {"GPL-2.0": ("This program", "", "2"), "GPL-3.0": ("This program", "", "3"), "LGPL-2.1": ("This library", "Lesser ", "2.1"),
        "LGPL-3.0": ("This library", "Lesser ", "3"), "AGPL-3.0": ("This program", "Affero ", "3")}
# Headers of source files.
HEADERS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "MIT": ["Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    **{name: [text.format(it=it, kind=kind, version=version) for text in (_GNU_HEADER, _GNU_HEADER + _GNU_WARRANTY)]
       for name, (it, kind, version) in _GNU.items()},
}


def license_templates() -> dict[str, list[str]]:
    """Notices, file headers and full texts of each licence, by SPDX identifier."""
    found = {name: [notice] for name, notice in NOTICES.items()}
    for name, titles in TITLES.items():
        found.setdefault(name, []).extend(f"{start} the {title}" for title in titles for start in ("under", "terms of"))
    for name, ids in SPDX.items():
        found.setdefault(name, []).extend(f"SPDX-License-Identifier: {i}" for i in ids)
    for name in ("MIT", "Apache-2.0"):
        found[name] += [f"SPDX-License-Identifier: {either}" for either in ("MIT OR Apache-2.0", "Apache-2.0 OR MIT")]
    for name, headers in HEADERS.items():
        found.setdefault(name, []).extend(headers)
    for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found.setdefault(file.stem, []).append(file.read_text("utf-8"))
    return found


def plain_words(text: Column) -> Column:
    """Lower-case words with one blank between; everything but letters and digits separates words."""
    return F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))


def _pairs_of(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _pairs(text: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    words = F.split(plain_words(text), " ")
    return F.transform(F.array(words), lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))[0]


def _least(pairs: Sequence[str], dice: float) -> int:
    """How many of a template's distinct pairs a passage has at least if it reaches ``dice``."""
    return math.ceil(dice / (2 - dice) * len(set(pairs)) - 1e-9)


def _needed(pairs: list[str], dice: float) -> list[str]:
    """Pairs of which a passage has at least one if it reaches ``dice``.

    Of any list with one pair more than may be missing it has one.  Pairs that
    the template has once tell best where it begins, and those with long words
    are the rarest.
    """
    times = Counter(pairs)
    return sorted(times, key=lambda p: (times[p] > 1, -max(map(len, p.split())), p))[:len(times) - _least(pairs, dice) + 1]


def _telling_words(templates: list[list[str]], dice: float) -> list[str]:
    """Words of which a passage has at least one if it reaches ``dice`` with any template.

    A template's words are taken until more of its pairs have one than may be
    missing: first those that are taken already, then long ones in many pairs.
    """
    taken: set[str] = set()
    for pairs in sorted(templates, key=len):
        left = {p for p in pairs if not taken & {*p.split()}}
        while len(left) >= _least(pairs, dice):
            uses = Counter(w for p in left for w in {*p.split()})
            taken.add(max(uses, key=lambda w: (min(len(w), 7), uses[w], w)))
            left = {p for p in left if not taken & {*p.split()}}
    return sorted(taken)


def _has_any(text: Column, words: list[str]) -> Column:
    """Whether one of the words is in the text, by one pass over it: the words are grouped by their first letters."""
    groups = (f"{first}(?:{'|'.join(w[1:] for w in of)})" for first, of in groupby(sorted(words), itemgetter(0)))
    return F.rlike(F.concat(F.lit(" "), F.lower(text)), F.lit(rf"[^a-z](?:{'|'.join(groups)})(?![a-z])"))


def _windows(text: Column, pairs: Column, dice: float) -> Column:
    """Runs of as many words as the template has that reach ``dice``, as they stand in the text.

    Each begins where the template would if one of the needed pairs stood at its place in it.
    """
    hits = F.filter(F.transform(pairs, lambda p, k: k - F.get("places", F.array_position("needed", p).cast("int") - 1)),
                    lambda k: k.isNotNull())
    starts = F.array_distinct(F.transform(hits, lambda k: F.greatest(k, F.lit(0))))
    run = lambda k: F.slice(pairs, k + 1, F.col("n_words") - 1)
    good = F.filter(starts, lambda k: _dice(run(k)) >= dice)
    pieces = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    return F.when(F.size(good) > 0, F.transform(F.array(pieces), lambda all_: F.transform(
        good, lambda k: F.rtrim(F.array_join(F.slice(all_, k + 1, F.col("n_words")), ""))))[0]).otherwise(F.array().cast("array<string>"))


def _dice(pairs: Column) -> Column:
    return 2 * F.size(F.array_intersect(pairs, "wanted")) / (F.size(F.array_distinct(pairs)) + F.size("wanted"))


def _best_of_each_place(found: Column) -> Column:
    """Of matches that overlap, the one that shares most pairs with its template; of different licences, all that share as many."""
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    equal = lambda a, b: (a["rank"] == b["rank"]) & (a["license"] != b["license"])
    return F.aggregate(found, F.filter(found, lambda _: F.lit(False)), lambda kept, m: F.when(
        F.exists(kept, lambda k: overlap(k, m) & ~equal(k, m)), kept).otherwise(F.concat(kept, F.array(m))))


def _number_of_places(text: Column, passages: Column) -> Column:
    """How often the passages stand in the text; where one holds another, only the longer counts."""
    start = F.struct(text.alias("rest"), F.lit(0).cast("long").alias("n"))

    def take(state, passage):
        rest = F.replace(state["rest"], passage, F.lit("\n"))
        found = (F.length(state["rest"]) - F.length(rest)) / (F.length(passage) - 1)
        return F.struct(rest.alias("rest"), (state["n"] + found.cast("long")).alias("n"))

    longest_first = F.transform(F.array_sort(F.transform(F.array_distinct(passages), lambda p: F.struct(
        (-F.length(p)).alias("size"), p.alias("passage")))), lambda p: p["passage"])
    return F.aggregate(longest_first, start, take)["n"]


def scan_licenses(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] | None = None, dice: float = DICE) -> DataFrame:
    """Licence notices and texts in every document: ``doc_id``, ``license``, ``dice``, ``passage``, ``n_passages``.

    ``docs`` has ``doc_id`` and ``text``; ``notices`` maps names to one or more
    templates (default: ``license_templates``), some hundreds at most.  A
    document's passages are its lines, paragraphs, their sentences, the whole
    text, and runs of as many words as the template has (``_windows``), so it
    does not matter how a notice is wrapped or what stands around it.  A passage
    matches a template if the Dice coefficient of their sets of word pairs is at
    least ``dice``.  Texts without any of the words that a match must have
    (``_telling_words``), and templates of which a text has too few pairs, are
    left out first, which does not change the result.

    Licences resemble each other, so where matches overlap, the closest counts
    (``_best_of_each_place``).  One row per document and licence, with the best
    passage (ties: the first in code-point order) and the number of places.
    Documents without notices, NULL and empty texts give no rows.  Templates of
    fewer than two words never match.  Rows that repeat a ``doc_id`` count as one
    document; NULL is an id too.
    """
    listed = [(name, _pairs_of(text)) for name, texts in (license_templates() if notices is None else notices).items()
              for text in ([texts] if isinstance(texts, str) else texts)]
    listed = [(name, pairs) for name, pairs in listed if pairs]
    result = "doc_id", "license", "dice", "passage", "n_passages"
    if not listed:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("dice"), F.lit("").alias("passage"),
                           F.lit(0).cast("long").alias("n_passages")).filter(F.lit(False)).select(*result)
    needed = [_needed(pairs, dice) for _, pairs in listed]
    templates = docs.sparkSession.createDataFrame(pa.table({
        "license": [name for name, _ in listed], "n_words": pa.array([len(p) + 1 for _, p in listed], pa.int32()),
        "least": pa.array([_least(p, dice) for _, p in listed], pa.int32()), "wanted": [sorted({*p}) for _, p in listed],
        "needed": needed, "places": pa.array([[p.index(x) for x in n] for (_, p), n in zip(listed, needed)], pa.list_(pa.int32()))}))

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = texts.filter(_has_any(F.col("text"), _telling_words([p for _, p in listed], dice)))
    texts = texts.withColumn("pairs", _pairs(F.col("text")))
    # Most texts have few pairs of any template, so few templates are left to look at one by one.
    every = docs.sparkSession.createDataFrame(pa.table({"every": [sorted({p for _, of in listed for p in of})]}))
    known = texts.crossJoin(F.broadcast(every)).select("doc_id", "text", "pairs", F.array_intersect("every", "pairs").alias("known"))
    likely = known.join(F.broadcast(templates), (F.size("known") >= F.col("least"))
                        & (F.size(F.array_intersect("known", "wanted")) >= F.col("least")))

    cuts = F.concat(F.array("text"), *(F.split("text", cut) for cut in (
        r"\n", r"\n|(?<=[.!?])\s+", r"\n\s*\n", r"\n\s*\n|(?<=[.!?])\s+")), _windows(F.col("text"), F.col("pairs"), dice))
    passages = likely.select("doc_id", "text", "license", "wanted", F.explode(F.array_distinct(cuts)).alias("passage"))
    scored = passages.withColumn("own", _pairs(F.col("passage"))).withColumn("dice", _dice(F.col("own"))).filter(F.col("dice") >= dice)
    start, common = F.position("passage", "text"), F.size(F.array_intersect("own", "wanted"))
    match = F.struct(F.struct((-common).alias("common"), (-F.col("dice")).alias("d")).alias("rank"), "passage", "license",
                     start.alias("start"), (start + F.length("passage")).alias("end"))
    found = scored.groupBy("doc_id", F.xxhash64("text").alias("text_id")).agg(
        F.array_sort(F.collect_set(match)).alias("found"), F.any_value("text").alias("text"))
    places = found.select("doc_id", "text_id", "text", F.explode(_best_of_each_place(F.col("found"))).alias("m"))
    places = places.groupBy("doc_id", "text_id", "m.license").agg(
        F.min(F.struct("m.rank.d", "m.passage")).alias("best"), F.collect_set("m.passage").alias("passages"), F.any_value("text").alias("text"))
    places = places.withColumn("n", _number_of_places(F.col("text"), F.col("passages")))
    return (places.groupBy("doc_id", "license").agg(F.min("best").alias("best"), F.sum("n").alias("n_passages"))
                  .select("doc_id", "license", (-F.col("best.d")).alias("dice"), "best.passage", "n_passages"))
