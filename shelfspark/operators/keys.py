"""Repeatable dense surrogate keys computed in parallel."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.joins import broadcast_if_small
from shelfspark.session import checkpoint_root

# Target rows per numbering bucket: one sort task handles about this many rows.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Offsets tables up to this many rows (16 bytes each) are broadcast.
MAX_BROADCAST_BUCKETS = 1_000_000


def dense_keys(df: DataFrame, order_cols: Sequence[str], key: str = "row_key",
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, width: str | None = None) -> DataFrame:
    """Add ``key`` numbering the rows 1..N, the same on every run over the same rows.

    With ``width``, a column of whole numbers, each row takes that many numbers
    in a row, and ``key`` is its first one.

    ``order_cols`` must identify each row.  A global ``row_number()`` would
    sort everything in one task; instead rows are hashed on ``order_cols``
    into ``ceil(N / rows_per_bucket)`` buckets, each bucket is numbered by a
    window partitioned on the bucket, and bucket offsets (a running sum over
    one count per bucket) are added.  The result equals a global numbering
    ordered by (bucket, order_cols), so it depends neither on file order nor
    on partitioning.  Hashing unique keys spreads rows evenly, so no bucket
    is hot even when other columns are skewed.
    """
    cols = [F.col(f"`{c}`") for c in order_cols]
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    with_bucket = df.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int"))
    taken = F.lit(1) if width is None else F.col(width)
    counts = with_bucket.groupBy("_bucket").agg(F.sum(taken).alias("_n"))
    # One row per bucket: the running sum is over ceil(N / rows_per_bucket) rows, not over the data.
    offsets = counts.select(
        "_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset"))
    # The offsets table has exactly `buckets` rows, so its size is known without counting it.
    if buckets <= MAX_BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    order = Window.partitionBy("_bucket").orderBy(*cols)
    place = F.row_number().over(order)
    if width is not None:
        place = F.sum(taken).over(order.rowsBetween(Window.unboundedPreceding, 0)) - taken + 1
    numbered = with_bucket.withColumn("_rn", place)
    keyed = numbered.join(offsets, "_bucket")
    return keyed.withColumn(key, (F.col("_offset") + F.col("_rn")).cast("long")).drop("_bucket", "_rn", "_offset")


def number_entities(df: DataFrame, entity_cols: Sequence[str], key: str,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Dimension table: each distinct tuple of ``entity_cols`` once, numbered 1..K in ``key``.

    The distinct step combines repeats map-side, so a tuple that holds a
    third of all rows costs one record per task in the shuffle.  NULLs count
    as equal values.
    """
    return dense_keys(df.select(*entity_cols).distinct(), entity_cols, key, rows_per_bucket)


def new_entities(df: DataFrame, dim: DataFrame, entity_cols: Sequence[str], key: str,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The distinct tuples of ``entity_cols`` that ``dim`` lacks, numbered on from its greatest ``key``.

    Keys already handed out never change, and without gaps the next ones follow.
    NULLs count as equal values.
    """
    known = dim.select(*[F.col(f"`{c}`").alias(f"_dim_{i}") for i, c in enumerate(entity_cols)])
    same = [F.col(f"`{c}`").eqNullSafe(F.col(f"_dim_{i}")) for i, c in enumerate(entity_cols)]
    checkpoint_root(df.sparkSession)
    fresh = df.select(*entity_cols).distinct().join(broadcast_if_small(known), same, "left_anti").checkpoint()
    last = dim.agg(F.max(key)).first()[0] or 0
    return dense_keys(fresh, entity_cols, key, rows_per_bucket).withColumn(key, F.col(key) + F.lit(last))


def attach_key(df: DataFrame, dim: DataFrame, entity_cols: Sequence[str], key: str) -> DataFrame:
    """Add the dimension's ``key`` to every row of ``df`` by a null-safe equi-join on ``entity_cols``.

    The dimension is broadcast only when its size is checked small;
    otherwise the join shuffles both sides and AQE splits skewed key
    partitions (the dimension side has one row per key, so a hot tuple
    costs little).
    """
    # The dimension may come from the same lineage as df: rename its columns so
    # the join condition cannot collapse into a trivially true self-comparison.
    renamed = dim.select(*[F.col(f"`{c}`").alias(f"_dim_{i}") for i, c in enumerate(entity_cols)],
                         F.col(key).alias("_dim_key"))
    small = broadcast_if_small(renamed)
    cond = [F.col(f"`{c}`").eqNullSafe(F.col(f"_dim_{i}")) for i, c in enumerate(entity_cols)]
    return (df.join(small, cond, "inner")
              .drop(*[f"_dim_{i}" for i in range(len(entity_cols))])
              .withColumnRenamed("_dim_key", key))
