"""Phrases whose words occur together more often than apart, found by fingerprints of all n-grams."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.shingles import in_groups, mix
from shelfspark.operators.joins import broadcast_if_small
from shelfspark.session import checkpoint_root

# Bits of the filters that tell which shorter phrases are frequent (8 MB); a wrong hit only costs time.
FILTER_BITS = 26
# A task aggregates this many n-grams at a time before it hands them to the shuffle.
GRAMS_IN_HAND = 4_000_000
# Rows whose texts are copied out of a batch together.
ROWS_AT_ONCE = 500
# Phrases are ranked in this many slices of a language before the best of each are ranked together.
SLICES = 64
NO_LANG = "und"

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_ENDS_PIECE, _BLANK = b".,;:!?\n\v\f\r", b" \t"
_IN_WORD = ~np.isin(np.arange(256), list(_ENDS_PIECE + _BLANK))
_BREAKS = np.isin(np.arange(256), list(_ENDS_PIECE))
_WORD = rb"[^ \t.,;:!?\n\v\f\r]+"

# Bases of the polynomials over letters and over words; all arithmetic is modulo 2**64, where odd numbers have inverses.
_LETTER_BASE, _CHECK_BASE, _WORD_BASE = 0x100000001B3, 0x5851F42D4C957F2D, 0x2545F4914F6CDD1D


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & ((1 << 64) - 1), np.uint64)
    out[:1] = 1
    return np.cumprod(out)


_LETTER_POWERS, _CHECK_POWERS = _powers(_LETTER_BASE, 4096), _powers(_CHECK_BASE, 4096)


class Words:
    """The words of many texts: where each begins, which may follow one another, and prefix polynomials over them."""

    def __init__(self, texts: list[bytes], langs: list[str], bits: int = 64):
        data = np.frombuffer(b"\n".join([b"", *texts, b""]).translate(_LOWER), np.uint8)
        inside = _IN_WORD[data]
        self.starts = np.flatnonzero(~inside[:-1] & inside[1:]) + 1
        ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        n, sizes = len(self.starts), ends - self.starts
        self.bounds = np.cumsum([1] + [len(t) + 1 for t in texts])
        self.text = np.searchsorted(self.bounds, self.starts, "right") - 1
        # The number of the piece that holds each word: how many separators come before it.
        self.piece = np.cumsum(_BREAKS[data])[self.starts] if n else np.zeros(0, np.int64)
        letters = data[inside].astype(np.uint64) + np.uint64(1)
        first = np.cumsum(sizes) - sizes
        place = (np.arange(len(letters)) - np.repeat(first, sizes)) & 4095
        self._spare = np.uint64(64 - bits)
        seed = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
        self._inverse = _powers(pow(_WORD_BASE, -1, 1 << 64), n + 1)
        self._seeds = np.array([seed[lang] for lang in langs], np.uint64)
        up, self._sums = _powers(_WORD_BASE, n + 1), []
        for powers in (_LETTER_POWERS, _CHECK_POWERS):
            words = mix(np.add.reduceat(letters * powers[place], first) + sizes.astype(np.uint64)) if n else letters
            self._sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:n], dtype=np.uint64)]))

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All runs of ``size`` words inside a piece: number of the first word, fingerprint, and check value (32 bits)."""
        last = len(self.starts) - size + 1
        at = np.flatnonzero(self.piece[:max(last, 0)] == self.piece[size - 1:]) if last > 0 else np.zeros(0, np.int64)
        seed = self._seeds[self.text[at]] + np.uint64(size)
        first, second = (mix((sums[at + size] - sums[at]) * self._inverse[at] + seed) for sums in self._sums)
        return at, first >> self._spare, (second >> np.uint64(32)).astype(np.int64)


def _slot(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def slot_filter(found: DataFrame) -> Broadcast:
    """A filter of ``1 << FILTER_BITS`` bits that has the slots of all fingerprints in ``found`` set.

    Its size does not depend on how many there are.
    """
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = _slot(batch.column(0).to_numpy().view(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(slot >> 6), pa.array(slot & 63)], names=["cell", "bit"])

    cells = (found.select("fingerprint").mapInArrow(slots, "cell long, bit long").groupBy("cell")
                  .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return found.sparkSession.sparkContext.broadcast(table)


def _passes(table: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    slot = _slot(fingerprints)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)).astype(np.int64)) & 1 == 1


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str], list[bytes]]]:
    """Row numbers, languages and texts, about a megabyte at a time; only these are copied out of a batch."""
    for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
        rows, langs = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        bodies = [b or b"" for b in batch.column(2).cast(pa.binary()).to_pylist()]
        for a, b in in_groups(bodies, 1 << 20):
            yield rows[a:b], langs[a:b], bodies[a:b]


def count_grams(texts: DataFrame, size: int, shorter: Broadcast | None, bits: int = 64) -> DataFrame:
    """Occurrences of each n-gram's fingerprint: ``fingerprint``, ``n``, ``row`` and ``at`` (one occurrence), ``low``, ``high``.

    ``low`` and ``high`` are the least and greatest check value; if they differ,
    several phrases share the fingerprint.  With ``shorter``, only n-grams count
    whose two parts of one word less pass that filter.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[], [], [], []]

        def column(k: int) -> np.ndarray:
            whole = np.concatenate(held[k])
            held[k].clear()
            return whole

        def summed() -> pa.RecordBatch:
            # One column after the other, so that no two are in memory twice.
            prints = column(0)
            # Where phrases share a fingerprint, their rows may alternate; the shuffle adds them up all the same.
            order = np.argsort(prints)
            prints = prints[order]
            checks = column(1)[order]
            first = np.flatnonzero(np.concatenate([[True], (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])]))
            chosen, checks = order[first], checks[first].astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (prints[first].view(np.int64), np.diff(np.append(first, len(prints))).astype(np.int32),
                                       column(2)[chosen], column(3)[chosen], checks)], names=["fingerprint", "n", "row", "at", "check"])

        for rows, langs, bodies in _groups(batches):
            words = Words(bodies, langs, bits)
            at, prints, checks = words.grams(size)
            if shorter is not None:
                inner_at, inner, _ = words.grams(size - 1)
                good = np.zeros(len(words.starts) + 1, bool)
                good[inner_at] = _passes(shorter.value, inner)
                keep = good[at] & good[at + 1]
                at, prints, checks = at[keep], prints[keep], checks[keep]
            if len(at):
                text = words.text[at]
                places = (words.starts[at] - words.bounds[text]).astype(np.int32)
                for parts, part in zip(held, (prints, checks.astype(np.uint32), rows[text], places)):
                    parts.append(part)
            if sum(map(len, held[0])) >= GRAMS_IN_HAND:
                yield summed()
        if held[0]:
            yield summed()

    # Tasks have already added up equal n-grams; shuffled as they are, their rows are smaller than an aggregate's.
    counted = texts.mapInArrow(count, "fingerprint long, n int, row long, at int, check long").repartition("fingerprint")
    return counted.groupBy("fingerprint").agg(F.sum("n").alias("n"), F.first("row").alias("row"), F.first("at").alias("at"),
                                              F.min("check").alias("low"), F.max("check").alias("high"))


def _phrase(size: int) -> re.Pattern[bytes]:
    return re.compile(rb"[ \t]+".join([_WORD] * size))


def phrases_at(texts: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """Read the phrases from the texts: ``lang``, ``phrase``, ``n`` for each of ``places`` (``row``, ``at``, ``n``)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrase = _phrase(size)
        for batch in batches:
            for lang, text, found in zip(*(batch.column(k).to_pylist() for k in range(3))):
                data = text.encode().translate(_LOWER)
                at = [b" ".join(phrase.match(data, f["at"])[0].split()).decode() for f in found]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array([f["n"] for f in found])],
                                                 names=["lang", "phrase", "n"])

    wanted = places.groupBy("row").agg(F.collect_list(F.struct("at", "n")).alias("found"))
    return (texts.join(broadcast_if_small(wanted.checkpoint()), "row").select("lang", "text", "found")
                 .mapInArrow(read, "lang string, phrase string, n long"))


def counted_by_text(texts: DataFrame, collided: DataFrame, size: int, bits: int = 64) -> DataFrame:
    """Count phrases that share a fingerprint by their words: ``lang``, ``phrase``, ``n``."""
    wanted = slot_filter(collided)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrase = _phrase(size)
        for _, langs, bodies in _groups(batches):
            words, counts = Words(bodies, langs, bits), Counter()
            at, prints, _ = words.grams(size)
            hit = _passes(wanted.value, prints)
            lower = [b.translate(_LOWER) for b in bodies]
            for k, fingerprint in zip(at[hit], prints[hit].view(np.int64)):
                text = words.text[k]
                found = phrase.match(lower[text], words.starts[k] - words.bounds[text])[0]
                counts[int(fingerprint), langs[text], b" ".join(found.split()).decode()] += 1
            if counts:
                keys = list(zip(*counts))
                yield pa.RecordBatch.from_arrays([*map(pa.array, keys), pa.array(list(counts.values()))],
                                                 names=["fingerprint", "lang", "phrase", "n"])

    found = texts.mapInArrow(read, "fingerprint long, lang string, phrase string, n long")
    return (found.join(broadcast_if_small(collided.select("fingerprint")), "fingerprint", "left_semi")
                 .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, longest: int, least: int, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times: (``lang``, ``phrase``, ``size``, ``n``), and words by ``lang``.

    Prefix polynomials give every n-gram its fingerprint from two sums.  Each
    task adds up equal ones, the shuffle adds up the tasks' counts and keeps one
    occurrence of each, and only the frequent ones are read from the texts.  A
    phrase can only be frequent if its parts are; so the frequent phrases of one
    length are a filter for the next.  Fingerprints that two phrases share show
    by a second value, and these phrases are counted by their words instead.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG)).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    out, shorter = [], None
    for size in range(1, longest + 1):
        counted = count_grams(texts, size, shorter, bits).filter(F.col("n") >= least).checkpoint()
        shorter = slot_filter(counted)
        phrases = phrases_at(texts, counted.filter("low = high"), size)
        collided = counted.filter("low != high")
        if not collided.isEmpty():
            phrases = phrases.unionAll(counted_by_text(texts, collided, size, bits).filter(F.col("n") >= least))
        out.append(phrases.withColumn("size", F.lit(size)))
    words = F.regexp_count("text", F.lit(r"[^ \t.,;:!?\n\x0B\f\r]+")).cast("long")
    return reduce(DataFrame.unionAll, out).checkpoint(), texts.groupBy("lang").agg(F.sum(words).alias("words"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000, absorbed: int = 50,
                 bits: int = 64) -> DataFrame:
    """Each language's ``most`` phrases of two to ``longest`` words that hold together best.

    ``docs`` has ``text`` and ``lang``.  Letters A to Z are lower-cased, and
    phrases do not cross ``. , ; : ! ?`` or the end of a line.  A phrase that
    occurs ``a`` times, at least ``least``, is cut after each word in turn; with
    ``l`` and ``r`` the occurrences of both parts, the lowest of ``1000000 * a * a
    / (l * r)``, rounded down, is its score.  A phrase is left out if a longer
    one of these contains it and occurs in at least ``absorbed`` percent of its
    places.

    Returns ``lang``, ``rank`` (by score, then ``a``, then the phrase), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words in the language) and ``score``.  A NULL text is
    empty and a NULL language is ``und``.  Repeated rows count as often as they
    occur.  Fingerprints have ``bits`` bits; fewer make more phrases share one, not
    another result.  ``docs`` is read several times and must give its rows in the
    same order, as stored tables do.
    """
    frequent, words = frequent_phrases(docs, longest, least, bits)
    split = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(split, start, size), " ")
    phrases = frequent.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumns({"top": exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), "bottom": exact("l") * exact("r")})
    cuts = cuts.withColumn("score", F.expr("top div bottom"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.filter("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("longer") * 100 < F.col("a") * absorbed, F.lit(True)))

    def best(rows: DataFrame, *groups: str | Column) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    kept = best(best(kept, "lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))), "lang")
    return kept.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")
