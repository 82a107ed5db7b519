"""Near-duplicate texts: consistent weighted sampling over TF-IDF shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.shingles import MIX, in_groups, mix, shingles
from shelfspark.session import checkpoint_root

WORDS = 5
SIMILARITY = 0.8
# Two texts of similarity 0.8 share some band with probability 0.999 if all their shingles weigh the same.  If they
# differ in rare shingles and share only the commonest, their sampled similarity is 0.72 and the probability 0.996.
BANDS = 18
SAMPLES_PER_BAND = 4
# Document frequencies are kept for this many hash slots, whatever the size of the corpus.
SLOTS = 1 << 18
# How many of a bucket's texts are compared with its others in each round; in a last round, all that can have a link.
LEADERS = (1, 8)
# Slots by which the weights of two texts are compared before the texts themselves are.
PARTS = 64
# Inverse document frequencies are raised to this power for sampling, so that common passages rarely bring texts together.
SAMPLING_POWER = 3

_DRAWS = 1 << 16


class _Sampler:
    """Improved consistent weighted sampling (Ioffe, 2010), with random numbers drawn once.

    A shingle's random numbers come from tables of 65,536 draws for each
    sample, at a place that depends on its hash, so all tasks agree.
    """

    def __init__(self) -> None:
        rng, n = np.random.default_rng(20), BANDS * SAMPLES_PER_BAND
        self.factors = rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
        self.rate = rng.gamma(2, 1, (n, _DRAWS)).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, (n, _DRAWS))).astype(np.float32)
        self.shift = rng.random((n, _DRAWS), np.float32)

    def bands(self, owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each text, one hash a band of the shingles sampled from it."""
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        sizes = np.diff(np.concatenate([first, [len(owner)]]))
        log_w, out = np.log(weights).astype(np.float32), np.zeros((BANDS, len(first)), np.uint64)
        for k in range(BANDS * SAMPLES_PER_BAND):
            slot = ((hashes * self.factors[k]) >> np.uint64(48)).astype(np.intp)
            rate, shift = self.rate[k][slot], self.shift[k][slot]
            level = np.floor(log_w / rate + shift)
            rank = self.log_c[k][slot] - rate * (level - shift + 1)
            least = np.minimum.reduceat(rank, first)
            hit = np.flatnonzero(rank == np.repeat(least, sizes))
            hit = hit[np.searchsorted(hit, first)]
            band = out[k // SAMPLES_PER_BAND]
            band[:] = mix(band * MIX + hashes[hit] + (level[hit].astype(np.int64).view(np.uint64) << np.uint64(48)))
        return out


_sampler: list[_Sampler] = []


def _bodies(column: pa.Array) -> list[bytes]:
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hash slot, between 1 (in every text) and 1.25 (rare).

    Every text's distinct shingles are counted; what comes to the driver are
    ``SLOTS`` sums.  Shingles that share a slot share its frequency.  What
    unrelated shingles add to a slot is the same share of all texts at every
    size of the corpus; up to twice that share, a shingle counts as rare.  The
    narrow range keeps the similarity of two texts close to the plain share of
    common shingles, with common passages counting for less.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            bodies = _bodies(batch.column(0))
            texts += len(bodies)
            for a, b in in_groups(bodies):
                _, hashes, _ = shingles(bodies[a:b], WORDS)
                seen += np.bincount((hashes % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], texts))],
                                         names=["slot", "n"])

    sums = (docs.select("text").mapInArrow(count, "slot long, n long")
                .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    slots, n = sums.column("slot").to_numpy(), sums.column("n").to_numpy()
    total = int(n[slots < 0].sum())
    seen = np.zeros(SLOTS)
    seen[slots[slots >= 0]] = n[slots >= 0]
    rare = max(1.0, 2 * seen.mean())
    most = max(total, rare) + 2
    rarity = np.log(most / (np.maximum(seen, rare) + 1)) / np.log(most / (rare + 1))
    return (1 + np.clip(rarity, 0, 1) / 4).astype(np.float32)


def _weigh(hashes: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF weights; a shingle that occurs often counts by the logarithm."""
    return (1 + np.log(times)) * weights[(hashes % np.uint64(SLOTS)).astype(np.int64)]


def sampled_bands(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, a fingerprint of the whole text and the text's band hashes."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not _sampler:
            _sampler.append(_Sampler())
        for batch in batches:
            bodies = _bodies(batch.column(2))
            for a, b in in_groups(bodies):
                owner, hashes, times = shingles(bodies[a:b], WORDS)
                bands = _sampler[0].bands(owner, hashes, _weigh(hashes, times, weights ** SAMPLING_POWER))
                flat = pa.array(bands.T.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], batch.column(1)[a:b],
                     pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * BANDS), flat)],
                    names=["doc_id", "print", "bands"])

    body = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.sha2(body, 256).alias("print"), body.alias("text"))
                .mapInArrow(sample, "doc_id long, print string, bands array<long>"))


def text_profiles(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, the distinct upper 32 bits of the shingles' hashes in order, the weight of each, and their sum.

    Shingles of one text that agree in these bits count as one, with their weights added.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = _bodies(batch.column(1))
            for a, b in in_groups(bodies):
                owner, hashes, times = shingles(bodies[a:b], WORDS)
                short = hashes >> np.uint64(16)
                first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (short[1:] != short[:-1])]))
                cuts = np.searchsorted(owner[first], np.arange(1, b - a))
                parts = [np.split(short[first].astype("<u4"), cuts),
                         np.split(np.add.reduceat(_weigh(hashes, times, weights), first).astype("<f4"), cuts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], *(pa.array([x.tobytes() for x in p], pa.binary()) for p in parts),
                     pa.array([float(w.sum()) for w in parts[1]])],
                    names=["doc_id", "hashes", "weights", "total"])

    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, hashes binary, weights binary, total double")


def weight_outlines(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Where each text's weight lies: ``doc_id``, ``total``, ``alone`` and ``parts``.

    ``alone`` is the weight of the shingles that no other of the ``members`` has,
    ``parts`` that of the others, by hash slot.  ``can_be_similar`` uses them.  They
    are NULL for an id that stands for several texts, any of which may be linked.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, x in zip(*(batch.column(k).to_pylist() for k in range(2))):
                hashes = np.frombuffer(x, "<i4")
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), doc_id)), pa.array(hashes)],
                                                 names=["doc_id", "hash"])

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x, v, once in zip(*(batch.column(k).to_pylist() for k in range(1, 4))):
                hashes, weights = np.frombuffer(x, "<u4"), np.frombuffer(v, "<f4")
                own = np.isin(hashes, np.array(once or [], "<i4").view("<u4"))
                parts = np.bincount(hashes[~own] % PARTS, weights[~own], PARTS)
                rows.append((float(weights.sum()), float(weights[own].sum()), parts.astype(np.float32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in
                                    enumerate([pa.float64(), pa.float64(), pa.list_(pa.float32())]))],
                names=["doc_id", "total", "alone", "parts"])

    own = profiles.join(members, "doc_id")
    each = own.select("doc_id", "hashes").mapInArrow(spread, "doc_id long, hash int")
    once = each.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1")
    once = once.groupBy("doc_id").agg(F.collect_list("hash").alias("once"))
    outlines = (own.join(once, "doc_id", "left").select("doc_id", "hashes", "weights", "once")
                   .mapInArrow(outline, "doc_id long, total double, alone double, parts array<float>"))
    single = lambda name: F.when(F.count(F.lit(1)) == 1, F.first(name)).alias(name)
    return outlines.groupBy("doc_id").agg(single("total"), single("alone"), single("parts"))


def can_be_similar(a: str, b: str) -> Column:
    """Whether the texts with the outlines in columns ``a`` and ``b`` may have a similarity of 0.8.

    The differences of two such texts' weights come to at most a ninth of the
    weights' sum.  They are at least what each has alone and, in every slot, the
    difference of the rest.
    """
    most = (F.col(f"{a}.total") + F.col(f"{b}.total")) / 9 + 0.01
    alone = F.col(f"{a}.alone") + F.col(f"{b}.alone")
    # The difference over all slots is quick to tell and rules out most pairs.
    overall = F.abs(F.col(f"{a}.total") - F.col(f"{a}.alone") - F.col(f"{b}.total") + F.col(f"{b}.alone"))
    gaps = F.zip_with(f"{a}.parts", f"{b}.parts", lambda x, y: F.abs(x - y).cast("double"))
    by_slot = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)
    return F.coalesce(alone + overall <= most, F.lit(True)) & F.coalesce(alone + by_slot <= most, F.lit(True))


def similar_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose texts' weighted Jaccard similarity is at least ``SIMILARITY``."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, v, y, w in zip(*(batch.column(k).to_pylist() for k in range(2, 6))):
                v, w = np.frombuffer(v, "<f4"), np.frombuffer(w, "<f4")
                both = float(v.sum() + w.sum())
                _, i, j = np.intersect1d(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), assume_unique=True,
                                         return_indices=True)
                common = float(np.minimum(v[i], w[j]).sum())
                good.append(common >= SIMILARITY * (both - common) - 1e-4)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(good))

    side = lambda name, x, v: profiles.select(F.col("doc_id").alias(name), F.col("hashes").alias(x), F.col("weights").alias(v))
    return (pairs.join(side("a", "x", "v"), "a").join(side("b", "y", "w"), "b")
                 .select("a", "b", "x", "v", "y", "w").mapInArrow(verify, "a long, b long"))


def join_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the classes (``doc_id``, ``class_id``) that ``links`` (a, b) connect; a class's id is its least.

    Works on links between classes.  In each pass every class moves to the
    least class it is linked with, and on to where that one moves; links inside
    a class fall away, and the others go on until none is left.
    """
    of = lambda end, name: classes.select(F.col("doc_id").alias(end), F.col("class_id").alias(name))
    edges = links.join(of("a", "u"), "a").join(of("b", "v"), "b").select("u", "v").filter("u != v")
    edges = edges.distinct().checkpoint()
    while not edges.isEmpty():
        near = edges.unionAll(edges.select("v", "u")).groupBy("u").agg(F.min("v").alias("v"))
        near = near.select("u", F.least("u", "v").alias("to"))
        moves = near.join(near.select(F.col("u").alias("to"), F.col("to").alias("further")), "to")
        moves = moves.select("u", F.col("further").alias("to")).checkpoint()
        classes = (classes.join(moves, classes["class_id"] == moves["u"], "left")
                          .select("doc_id", F.coalesce("to", "class_id").alias("class_id")))
        edges = (edges.join(moves, "u").select(F.col("to").alias("u"), "v")
                      .join(moves.select(F.col("u").alias("v"), F.col("to").alias("w")), "v")
                      .select("u", F.col("w").alias("v")).filter("u != v").distinct().checkpoint())
    return classes.checkpoint()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's class of near-duplicates: ``doc_id``, ``class_id``, ``kept``.

    ``docs`` has ``doc_id`` (whole numbers, unique) and ``text``.  Two texts are
    linked when the weighted Jaccard similarity of their shingles of five words,
    weighted by occurrences times inverse document frequency, is at least 0.8;
    classes are what links connect, and ``class_id`` is the smallest id in it.

    1. Weights come from all texts (``shingle_weights``).
    2. Texts are sampled and their samples banded; equal texts go on as one.
    3. Texts that share a band are compared, but not all with all: in each round
       every bucket compares its texts with a few of them, which are then done,
       and so are buckets that have become one class.  Of what two rounds leave
       open, all pairs are compared that can be similar given where their weights
       lie (``can_be_similar``), so no link between classes is missed.

    A NULL text is empty; empty texts are one class.  Rows with a NULL ``doc_id``
    are not compared: each is its own class, NULL, and kept.  A ``doc_id`` on
    several rows stands for all its texts, and each of the rows is returned.
    """
    spark: SparkSession = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    unnamed = docs.filter("doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(True).alias("kept"))
    docs = docs.filter("doc_id is not null")
    weights = shingle_weights(docs)
    sampled = sampled_bands(docs, weights).checkpoint()
    distinct = sampled.groupBy("print").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    distinct = distinct.checkpoint()

    banded = distinct.select(F.col("first").alias("doc_id"), F.posexplode("bands").alias("band", "hash"))
    banded = banded.select("doc_id", F.xxhash64("band", "hash").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    buckets = banded.join(shared, "bucket").checkpoint()
    members = buckets.select("doc_id").distinct()
    profiles = text_profiles(docs.join(members, "doc_id"), weights).checkpoint()
    classes = members.select("doc_id", F.col("doc_id").alias("class_id")).checkpoint()

    for leaders in [*LEADERS, None]:
        rows = buckets.join(classes, "doc_id")
        sizes = rows.groupBy("bucket").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"),
                                           F.min("class_id").alias("low"), F.max("class_id").alias("high"))
        # Only where texts of different classes are left.
        rows = rows.join(sizes.filter("low != high").select("bucket", "least", "n"), "bucket")
        if leaders is None:
            outlines = weight_outlines(rows.select("doc_id").distinct(), profiles)
            rows = rows.join(outlines.select("doc_id", F.struct("total", "alone", "parts").alias("outline")), "doc_id")
            # Of two similar texts, neither has more than a fifth of its weight alone, and one at most an eighth.
            share = F.coalesce(F.col("outline.alone") - 0.01, F.lit(0.0)) / F.coalesce("outline.total", F.lit(1.0))
            rows, leads = rows.filter(share <= 1 / 5), share <= 1 / 8
        else:
            rows = rows.withColumn("outline", F.lit(None))
            leads = (F.col("doc_id") == F.col("least") if leaders == 1
                     else F.pmod(F.xxhash64("doc_id", "bucket"), F.col("n")) < leaders)
        rows = rows.select("bucket", "doc_id", "class_id", leads.alias("leads"), "outline").checkpoint()
        if rows.isEmpty():
            break
        one = rows.filter("leads").select("bucket", F.col("doc_id").alias("a"), F.col("class_id").alias("class_a"),
                                          F.col("outline").alias("outline_a"))
        pairs = rows.join(one, "bucket").filter((F.col("class_a") != F.col("class_id"))
                                                & (~F.col("leads") | (F.col("a") < F.col("doc_id"))))
        if leaders is None:
            pairs = pairs.filter(can_be_similar("outline", "outline_a"))
        pairs = pairs.select("a", F.col("doc_id").alias("b")).distinct()
        classes = join_classes(classes, similar_pairs(pairs, profiles))
        buckets = rows.filter("not leads").select("doc_id", "bucket")

    joined = distinct.join(classes, distinct["first"] == classes["doc_id"], "left")
    joined = joined.select("print", F.coalesce("class_id", "first").alias("class_id"))
    found = sampled.select("doc_id", "print").join(joined, "print")
    return found.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept")).unionAll(unnamed)
