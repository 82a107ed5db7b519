"""Hard negatives for contrastive training: rows of other labels that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_root

# Vectors that are scored together, on both sides, and anchors that are scored at a time.
BLOCK_ROWS = 4096
TILE_ANCHORS = 256
# Bytes of anchors that every task is sent in one pass over all rows.
BYTES_A_PASS = 32 << 20

CANDIDATES = "anchor long, score long, id long, row long"
_INT64 = np.iinfo(np.int64)


def _matrix(vectors: list[bytes], dims: int) -> np.ndarray:
    """Vectors of whole numbers as rows, padded with zeros."""
    out = np.zeros((len(vectors), dims))
    for k, v in enumerate(vectors):
        out[k, :len(v) // 8] = np.frombuffer(v, "<f8")
    return out


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that take part, with a number of their own: ``row``, ``id``, ``label`` and ``vector`` (packed whole numbers)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy())
            whole = np.floor(flat.astype("<f8") * scale)
            packed = [whole[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(3)), pa.array(packed, pa.binary())],
                                             names=["row", "id", "label", "vector"])

    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("id"),
                          F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.filter("id is not null and label is not null and vector is not null").filter(finite).mapInArrow(
        pack, "row long, id long, label long, vector binary")


def _scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products; beyond 64 bits, they stay at the limit."""
    if np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * rows.shape[1] < 2 ** 53:
        return (rows @ anchors.T).astype(np.int64)
    exact = lambda m: np.array([[int(x) for x in r] for r in m], object).reshape(m.shape)
    return np.clip(exact(rows) @ exact(anchors).T, _INT64.min, _INT64.max).astype(np.int64)


class _Windows:
    """The best rows seen so far of every window of every anchor in a block."""

    def __init__(self, block: list[dict], dims: int, alike: bool, most: int):
        self.rows, self.labels = (np.array([a[c] for a in block]) for c in ("row", "label"))
        self.vectors = _matrix([a["vector"] for a in block], dims)
        width = max(len(a["low"]) for a in block)
        # A window that an anchor lacks lets nothing through.
        self.low = np.array([[*a["low"], *[1] * (width - len(a["low"]))] for a in block], np.int64).reshape(len(block), width)
        self.high = np.array([[*a["high"], *[0] * (width - len(a["high"]))] for a in block], np.int64).reshape(len(block), width)
        self.alike, self.most = alike, most
        self.best = np.zeros((4, 0), np.int64)

    def add(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        width, found = self.low.shape[1], [self.best]
        for a in range(0, len(self.rows), TILE_ANCHORS):
            tile = slice(a, a + TILE_ANCHORS)
            scores = _scores(vectors, self.vectors[tile])
            fits = (labels[:, None] == self.labels[tile]) == self.alike
            fits &= rows[:, None] != self.rows[tile]
            for j in range(width):
                at, anchor = np.nonzero(fits & (scores >= self.low[tile, j]) & (scores <= self.high[tile, j]))
                found.append(np.stack([(anchor + a) * width + j, scores[at, anchor], ids[at], rows[at]]))
        window, score, name, row = best = np.concatenate(found, 1)
        best = best[:, np.lexsort((row, name, ~score, window))]
        first = np.searchsorted(best[0], best[0], "left")
        place = np.arange(best.shape[1]) - first
        self.best = best[:, place < self.most]
        # Of a full window, only rows that score no less than its last one can still matter.
        last = best[:, place == self.most - 1]
        self.low.reshape(-1)[last[0]] = last[1]

    def rows_found(self) -> pa.RecordBatch:
        """Each row once for an anchor, whatever the number of windows it is in."""
        anchor = self.rows[self.best[0] // max(1, self.low.shape[1])]
        _, once = np.unique(np.stack([anchor, self.best[3]]), axis=1, return_index=True)
        return pa.RecordBatch.from_arrays([pa.array(x[once]) for x in (anchor, *self.best[1:])], names=["anchor", "score", "id", "row"])


def best_in_windows(rows: DataFrame, anchors: DataFrame, dims: int, alike: bool, most: int) -> DataFrame:
    """Candidates for the first ``most`` rows of each anchor's windows: ``anchor``, ``score``, ``id``, ``row``.

    ``anchors`` has the windows' bounds in the arrays ``low`` and ``high``.  Only
    rows with the anchor's label count if ``alike``, else only those with another.
    Anchors are sent to all tasks in blocks, as many at a time as
    ``BYTES_A_PASS`` allows, and each task returns what is best among its own rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: dict[int, _Windows] = {}
        for batch in batches:
            for k, block, mine in zip(*(batch.column(c) for c in ("k", "anchors", "rows"))):
                if (key := k.as_py()) not in windows:
                    windows[key] = _Windows(block.as_py(), dims, alike, most)
                mine = mine.as_py()
                windows[key].add(*(np.array([r[c] for r in mine]) for c in ("row", "id", "label")),
                                 _matrix([r["vector"] for r in mine], dims))
        yield from (w.rows_found() for w in windows.values())

    n_blocks = -(-anchors.count() // BLOCK_ROWS)
    block = F.pmod(F.xxhash64("row"), F.lit(max(1, n_blocks))).cast("int")
    grouped = anchors.groupBy(block.alias("k")).agg(F.collect_list(F.struct("row", "label", "vector", "low", "high")).alias("anchors"))
    grouped = grouped.checkpoint()
    a_pass = max(1, BYTES_A_PASS // (BLOCK_ROWS * 8 * max(1, dims)))
    found = []
    for first in range(0, max(1, n_blocks), a_pass):
        blocks = F.sequence(F.lit(first), F.lit(min(first + a_pass, max(1, n_blocks)) - 1))
        pairs = rows.withColumn("k", F.explode(blocks)).join(F.broadcast(grouped.filter(F.col("k").between(first, first + a_pass - 1))), "k")
        found.append(pairs.select("k", "anchors", "rows").mapInArrow(score, CANDIDATES))
    return reduce(DataFrame.unionAll, found)


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Rows packed as they lie, ``BLOCK_ROWS`` in a row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(a, BLOCK_ROWS).to_struct_array()
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)], names=["rows"])

    return rows.mapInArrow(pack, "rows array<struct<row:long,id:long,label:long,vector:binary>>")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score well below the positive.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``;
    ``is_anchor`` chooses the anchors by column ``id``.  Components become
    ``floor(scale * x)``, and a row's score is its inner product with the anchor.
    An anchor's positives are the ``positives`` other rows of its label with the
    highest scores; the negatives of one are the ``negatives`` highest rows of
    other labels with ``least_percent`` to ``most_percent`` percent of its score.
    Ties go to the smaller id.

    All rows are scored against the anchors twice, block by block: first for the
    positives, then for rows inside the windows that these open.  Each task
    returns the best of its own rows only.  These are shuffled by anchor and
    sorted within partitions by descending score and id; one pass over each
    partition opens a window at every positive and gives out the negatives that
    follow, with no anchor's rows ever held together.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, a label or a
    vector, or with a component that is NULL or not finite, take no part.
    Repeated rows and ids are rows of their own.  Shorter vectors end in zeros.
    """
    checkpoint_root(vectors.sparkSession)
    usable = usable_vectors(vectors, scale).checkpoint()
    dims = (usable.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 8
    rows = _in_blocks(usable)
    anchors = usable.filter(is_anchor)
    everything = anchors.withColumns({"low": F.array(F.lit(int(_INT64.min))), "high": F.array(F.lit(int(_INT64.max)))})
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id", "row")
    chosen = (best_in_windows(rows, everything, dims, True, positives)
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives).drop("place").checkpoint())

    bound = lambda percent, up: F.expr(f"transform(scores, s -> cast({'ceil' if up else 'floor'}(cast(s as decimal(20,0)) * {percent} / 100) as long))")
    scores = chosen.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_set("score"), False).alias("scores"))
    windows = anchors.join(scores, "row").withColumns({"low": bound(least_percent, True), "high": bound(most_percent, False)})
    below = best_in_windows(rows, windows.drop("scores"), dims, False, negatives)

    keyed = chosen.withColumn("negative", F.lit(False)).unionAll(below.withColumn("negative", F.lit(True)))
    keyed = keyed.join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
    in_order = keyed.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id", "row")

    def give_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened = None, []
        for batch in batches:
            out = []
            for key, name, score, row_id, negative in zip(*(batch.column(c).to_pylist() for c in ("anchor", "anchor_id", "score", "id", "negative"))):
                if key != anchor:
                    anchor, opened = key, []
                if not negative:
                    opened.append([row_id, score, 0])
                    continue
                for window in opened:
                    positive, top, given = window
                    if given < negatives and least_percent * top <= 100 * score <= most_percent * top:
                        window[2] += 1
                        out.append((name, positive, given + 1, row_id, top, score))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), result.types)], schema=result)

    result = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()),
                        ("positive_score", pa.int64()), ("negative_score", pa.int64())])
    return in_order.select("anchor", "anchor_id", "score", "id", "negative").mapInArrow(
        give_out, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
