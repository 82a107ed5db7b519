"""Per-key ordered sequences that stay balanced when one key is hot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_root


def in_slices(df: DataFrame, key: str, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on (key, order) and add ``_slice``, the number of each row's range.

    A hot key is thus cut into consecutive slices.  The result is checkpointed,
    so the numbers stay fixed across the actions that read them, even when
    executors are lost.
    """
    checkpoint_root(df.sparkSession)
    columns = [F.col(c) for c in (key, *order)]
    # Without an explicit count the range shuffle uses the session's width and AQE may merge
    # adjacent small partitions, which keeps every slice a contiguous range of (key, order).
    ranged = df.repartitionByRange(partitions, *columns) if partitions else df.repartitionByRange(*columns)
    return ranged.withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)


def carry_forward(df: DataFrame, key: str, order: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Replace each NULL in ``value`` by the last value before it, in ``order``, of the same key.

    Any number of rows may lie between.  A hot key stays split among tasks:
    each slice fills its own rows, and what it cannot know comes from a table
    with the last value of every slice.
    """
    sliced = in_slices(df, key, order, partitions)
    at = F.struct(*[F.col(c) for c in order])
    within = Window.partitionBy("_slice", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    known = F.max_by(value, F.when(F.col(value).isNotNull(), at))
    slices = sliced.groupBy("_slice", key).agg(known.alias("_known"))
    slices = slices.select("_slice", key, F.last("_known", True).over(earlier).alias("_before"))
    filled = sliced.withColumn(value, F.last(value, True).over(within)).join(slices, ["_slice", key])
    return filled.withColumn(value, F.coalesce(value, "_before")).select(*df.columns)


def running_sums(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Replace ``values`` by their running sums over the rows of each key, and add ``total_`` + v, the key's whole sum.

    A hot key stays split among tasks, as in :func:`carry_forward`.
    """
    sliced = in_slices(df, key, order, partitions)
    within = Window.partitionBy("_slice", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    all_slices = Window.partitionBy(key)
    earlier = all_slices.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("_slice", key).agg(*[F.sum(v).alias(v) for v in values])
    slices = slices.select("_slice", key, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values],
                           *[F.sum(v).over(all_slices).alias(f"total_{v}") for v in values])
    summed = sliced.withColumns({v: F.sum(v).over(within) for v in values}).join(slices, ["_slice", key])
    summed = summed.withColumns({v: F.col(v) + F.col(f"_before_{v}") for v in values})
    return summed.select(*df.columns, *[f"total_{v}" for v in values])


def with_previous(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                  partitions: int | None = None, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value of the previous row of the same key.

    Rows are ordered within a key by ``order`` (which, with ``key``, must
    identify a row).  A window partitioned only by ``key`` would put every
    row of a hot key into one task.  Instead the rows are range-partitioned
    on (key, order), so a hot key is cut into consecutive slices held by
    different tasks, and the window runs per (slice, key).  As slices are
    consecutive, only the first key of a slice can have begun in an earlier
    one; its first row there takes its predecessor from the last row of the
    slice before, out of a table with one row per slice.
    The sliced table is checkpointed so the slice numbers stay fixed across
    the actions that read them, even when executors are lost.
    """
    order_cols = [F.col(c) for c in order]
    sliced = in_slices(df, key, order, partitions)

    last = F.max_by(F.struct(F.col(key).alias("_key"), F.struct(*values).alias("_values")), F.struct(key, *order_cols))
    before = sliced.groupBy("_slice").agg(last.alias("_last"))
    before = before.select("_slice", F.lag("_last").over(Window.orderBy("_slice")).alias("_before"))

    w = Window.partitionBy("_slice", key).orderBy(*order_cols)
    inner = sliced.withColumns({f"{prefix}{v}": F.lag(v).over(w) for v in values} | {"_head": F.row_number().over(w) == 1})
    continued = F.col("_head") & F.col("_before._key").eqNullSafe(F.col(key))
    rows = inner.join(F.broadcast(before), "_slice")
    rows = rows.withColumns({f"{prefix}{v}": F.when(continued, F.col(f"_before._values.{v}")).otherwise(F.col(f"{prefix}{v}"))
                             for v in values})
    return rows.drop("_slice", "_head", "_before")
