"""Streaming catalog jobs: enrichment, latest status per listing, daily size mix.

Each job reads listing fetches from a landing folder of Parquet files as
they arrive, keeps its progress in a checkpoint folder, and can be stopped
and restarted at any point without losing or repeating rows.  Copies of a
fetch (same request_id) are dropped with streaming state that never
expires, because a copy may arrive any time later; for large deployments
the RocksDB state store keeps that state on local disk instead of the JVM
heap (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.functions.numbers import half_up_ratio, utc_date
from shelfspark.operators.enrich import enrich_listings, scored_listings
from shelfspark.streaming.upsert import batch_staging, read_table, upsert_into

ENRICHED_STREAM_COLUMNS = (
    "request_id", "size_pos", "listing_id", "retailer", "brand_name", "sub_brand_name", "category",
    "subcategory", "size", "size_group", "is_available", "availability_percentage", "status",
    "Warning_Sanction", "scraped_at",
)


def listing_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing fetches arriving as Parquet files in ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_enrichment(stream: DataFrame, aliases: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Append enriched size rows of every new fetch to Parquet at ``out_dir``, exactly once.

    Runs until the data available now is processed (``availableNow``), so
    it can be scheduled like a batch job; the checkpoint makes a rerun pick
    up where the last one stopped.  The file sink commits each micro-batch
    atomically with the checkpoint, so a crash never leaves half a batch.
    """
    rows = enrich_listings(stream, aliases, extra_columns=("scraped_at",)).select(*ENRICHED_STREAM_COLUMNS)
    query = (rows.writeStream.format("parquet").outputMode("append")
                 .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True).start())
    _run(query)


def run_latest_status(stream: DataFrame, table_dir: str, checkpoint_dir: str, buckets: int = 64) -> None:
    """Maintain one row per listing: its latest fetch with availability ratio and status.

    A streaming aggregation keeps, per listing, the fetch with the greatest
    (scraped_at, loaded_at, request_id), so a late fetch with a newer
    scrape time replaces the state and an older one never does.  Changed
    listings of each micro-batch are upserted into the table at ``table_dir``.
    """
    scored = scored_listings(stream.select("listing_id", "request_id", "scraped_at", "loaded_at",
                                           "total_sizes", "available_size"))
    scored = scored.withColumns({
        "availability_percentage": F.when(F.col("total_sizes").isNotNull(), F.col("availability_percentage")),
        "status": F.when(F.col("total_sizes").isNotNull(), F.col("status")),
    })
    best = F.max_by(F.struct("scraped_at", "request_id", "availability_percentage", "status"),
                    F.struct("scraped_at", "loaded_at", "request_id"))
    latest = scored.groupBy("listing_id").agg(best.alias("_b")).select("listing_id", "_b.*")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_into(batch, table_dir, batch_staging(checkpoint_dir, batch_id), ["listing_id"], buckets)

    query = (latest.writeStream.outputMode("update").foreachBatch(upsert)
                   .option("checkpointLocation", os.path.join(checkpoint_dir, "query"))
                   .trigger(availableNow=True).start())
    _run(query)


def latest_status_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained latest-status table."""
    return read_table(spark, table_dir).select("listing_id", "scraped_at", "request_id",
                                                "availability_percentage", "status")


def run_daily_size_mix(stream: DataFrame, aliases: DataFrame, table_dir: str, checkpoint_dir: str,
                       buckets: int = 8) -> None:
    """Maintain enriched size-row counts per UTC scrape date and size group.

    Copies are dropped before counting; no watermark is set, so a fetch
    that arrives however late still updates its date's counts.
    """
    rows = enrich_listings(stream, aliases, extra_columns=("scraped_at",))
    counts = rows.groupBy(utc_date(F.col("scraped_at")).alias("scrape_date"), "size_group").agg(
        F.count(F.lit(1)).alias("n_rows"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_into(batch, table_dir, batch_staging(checkpoint_dir, batch_id), ["scrape_date", "size_group"],
                    buckets)

    query = (counts.writeStream.outputMode("update").foreachBatch(upsert)
                   .option("checkpointLocation", os.path.join(checkpoint_dir, "query"))
                   .trigger(availableNow=True).start())
    _run(query)


def daily_size_mix_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shares per date from the maintained counts (a window over the few rows of each date)."""
    counts = read_table(spark, table_dir)
    total = F.sum("n_rows").over(Window.partitionBy("scrape_date"))
    return counts.select("scrape_date", "size_group", "n_rows",
                         half_up_ratio(F.col("n_rows"), total, 2, 100).alias("pct"))
