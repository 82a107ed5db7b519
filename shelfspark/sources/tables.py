"""Reading the catalog's Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped listing snapshots: one row per product-page fetch, copies included."""
    return read_table(spark, base_dir, "listings")


def brand_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand alias dictionary: alias_key -> (brand_name, sub_brand_name)."""
    return read_table(spark, base_dir, "brand_aliases")


def listing_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw landing JSON lines of a later scrape drop."""
    return read_table(spark, base_dir, "listing_json")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the stored table.

    Reading the stored copy cuts the lineage: later actions start from the
    files instead of recomputing the plan, and a lost executor costs a
    re-read, not a recomputation from the raw input.  An existing ``path``
    is an error: nothing already there is replaced.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Stored tables aim at about this many rows per bucket file, within these bounds.
ROWS_PER_STORED_BUCKET = 8_000_000
MAX_STORED_BUCKETS = 50_000
# Below the shuffle width, keep at least this many rows in a bucket.
MIN_ROWS_PER_STORED_BUCKET = 200_000


def stored_buckets(spark: SparkSession, n_rows: int) -> int:
    """Bucket count for a stored table of ``n_rows``.

    About ``ROWS_PER_STORED_BUCKET`` rows per bucket, but at least the
    shuffle width once the table is large enough to fill it with buckets of
    ``MIN_ROWS_PER_STORED_BUCKET`` rows, and never more than the cap.  Small
    tables get few files; large ones get one task per bucket in later joins.
    """
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    want = -(-n_rows // ROWS_PER_STORED_BUCKET)
    floor = min(width, -(-n_rows // MIN_ROWS_PER_STORED_BUCKET))
    return max(1, min(MAX_STORED_BUCKETS, max(floor, want)))


def write_bucketed(df: DataFrame, path: str, table_name: str, column: str, buckets: int) -> DataFrame:
    """Store ``df`` hash-bucketed and sorted on ``column`` as a catalog table at ``path``.

    The rows are first repartitioned on ``column`` with the same hash the
    bucketing uses, so each task writes exactly one bucket file (without it
    every task would write a file per bucket).  Later joins and aggregations
    on ``column`` between projections of this table read matching buckets
    in the same task and need no shuffle.
    """
    from pyspark.sql import functions as F

    (df.repartition(buckets, F.col(column))
       .write.format("parquet").bucketBy(buckets, column).sortBy(column)
       .option("path", path).saveAsTable(table_name))
    return df.sparkSession.table(table_name)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; an absent folder (nothing was written there) is empty."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
