"""Keyed upserts of micro-batch results into a Parquet table, for ``foreachBatch`` sinks."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BUCKET_COLUMN = "_bucket"
BUCKETS_COLUMN = "_buckets"


def _read_or_none(df: DataFrame, path: str):
    """The table at ``path``; None only if nothing is there yet."""
    try:
        return df.sparkSession.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert_into(batch: DataFrame, table_path: str, staging_path: str, keys: Sequence[str],
                buckets: int) -> None:
    """Replace the rows of ``keys`` present in ``batch`` and insert the new ones; a key may have several rows.

    The table is partitioned by a hash bucket of the keys.  Only buckets the
    batch touches are read (partition pruning), merged, written to
    ``staging_path`` and swapped in with a dynamic partition overwrite, so a
    micro-batch costs the size of its buckets, not of the whole table.  The
    batch is stored first and so computed once.
    Replaying the same batch (after a failure) gives the same table.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(staging_path, name)
        rows.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    fresh = stored(batch.withColumns({BUCKET_COLUMN: bucket, BUCKETS_COLUMN: F.lit(buckets)}), "batch")
    touched = [r[0] for r in fresh.select(BUCKET_COLUMN).distinct().collect()]
    if not touched:
        return
    current = _read_or_none(batch, table_path)
    if current is not None:
        # Keys are placed by hash modulo the bucket count: another count would miss old rows.
        known = current.select(BUCKETS_COLUMN).limit(1).collect()
        if known and known[0][0] != buckets:
            raise ValueError(f"table at {table_path} uses {known[0][0]} buckets, not {buckets}")
        kept = (current.filter(F.col(BUCKET_COLUMN).isin(touched))
                       .join(fresh.select(*keys), list(keys), "left_anti"))
        # The table can't be read and replaced at once.
        merged = stored(kept.unionByName(fresh.select(*current.columns)).repartition(F.col(BUCKET_COLUMN)), "merged")
    else:
        merged = fresh.repartition(F.col(BUCKET_COLUMN))
    # One task writes a bucket, so that it has one file.
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(BUCKET_COLUMN).parquet(table_path))


def read_table(spark, table_path: str) -> DataFrame:
    """Read an upserted table without its bucket columns."""
    return spark.read.parquet(table_path).drop(BUCKET_COLUMN, BUCKETS_COLUMN)


def batch_staging(root: str, batch_id: int) -> str:
    """Staging folder of one micro-batch; a replayed batch reuses (overwrites) it."""
    return os.path.join(root, "_staging", f"batch={batch_id}")
