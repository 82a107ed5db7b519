"""Reports over fetches and enriched size rows.

All are grouped aggregates: Spark aggregates each task's rows first and
shuffles only partial results, so a retailer or brand holding a large share
of the rows costs one partial record per task.  Windows run only over the
already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions.numbers import utc_date
from shelfspark.operators.enrich import scored_listings
from shelfspark.plans.catalog import distinct_listings, enriched

_MICROS_PER_HOUR = 3_600_000_000


def late_arrivals(df: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Per retailer and UTC load date: fetches that landed more than ``max_delay_hours`` after scraping."""
    delay = (F.unix_micros("loaded_at") - F.unix_micros("scraped_at")) / F.lit(float(_MICROS_PER_HOUR))
    late = df.select("retailer", utc_date(F.col("loaded_at")).alias("load_date"), delay.alias("_delay"))
    late = late.filter(F.col("_delay") > max_delay_hours)
    return late.groupBy("retailer", "load_date").agg(
        F.count(F.lit(1)).alias("n_late"), F.max("_delay").cast("double").alias("max_delay_hours"))


def late_arrival_report(spark: SparkSession, base_dir: str, max_delay_hours: float = 24.0) -> DataFrame:
    """Fetches that reached the landing area more than a day after they were scraped."""
    df = distinct_listings(spark, base_dir, ("retailer", "scraped_at", "loaded_at"))
    return late_arrivals(df, max_delay_hours)


def _graded_fetches(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    df = distinct_listings(spark, base_dir, ("retailer", "total_sizes", "available_size") + tuple(extra))
    return scored_listings(df.filter(F.col("total_sizes").isNotNull()))


def daily_retailer_availability(spark: SparkSession, base_dir: str, window_days: int = 7) -> DataFrame:
    """Per retailer and UTC scrape date: fetches, mean ratio, sanctions, and a trailing 7-day mean."""
    graded = _graded_fetches(spark, base_dir, ("scraped_at",))
    daily = graded.groupBy("retailer", utc_date(F.col("scraped_at")).alias("scrape_date")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.avg("availability_percentage").alias("avg_ratio"),
        F.count_if(F.col("status") == "Sanction").cast("long").alias("n_sanction"))
    day_no = F.unix_date("scrape_date")
    trailing = Window.partitionBy("retailer").orderBy(day_no).rangeBetween(-(window_days - 1), 0)
    return daily.withColumn("avg_ratio_7d", F.avg("avg_ratio").over(trailing)).select(
        "retailer", "scrape_date", "n_fetches", "avg_ratio", "n_sanction", "avg_ratio_7d")


def retailer_availability_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per retailer: fetches graded Sanction, Warning and OK, and the sanction rate."""
    graded = _graded_fetches(spark, base_dir)
    out = graded.groupBy("retailer").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("status") == "Sanction").cast("long").alias("n_sanction"),
        F.count_if(F.col("status") == "Warning").cast("long").alias("n_warning"),
        F.count_if(F.col("status") == "OK").cast("long").alias("n_ok"))
    return out.withColumn("sanction_rate", (F.col("n_sanction") / F.col("n_fetches")).cast("double"))


def brand_size_group_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per canonical brand and size group: size rows and the share available."""
    rows = enriched(spark, base_dir)
    out = rows.groupBy("brand_name", "size_group").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_available") == 1).cast("long").alias("n_available"))
    return out.withColumn("available_share", (F.col("n_available") / F.col("n_rows")).cast("double"))


def status_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size-row counts by retailer, category and size group with every subtotal (CUBE)."""
    # Counted by all three columns first, so that only the few counts are copied for the subtotals.
    counts = enriched(spark, base_dir).groupBy("retailer", "category", "size_group").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("status") == "Sanction").alias("n_sanction"),
        F.count_if(F.col("status") == "Warning").alias("n_warning"))
    out = counts.cube("retailer", "category", "size_group").agg(
        F.grouping("retailer").cast("int").alias("g_retailer"),
        F.grouping("category").cast("int").alias("g_category"),
        F.grouping("size_group").cast("int").alias("g_size_group"),
        *[F.sum(c).alias(c) for c in ("n_rows", "n_sanction", "n_warning")])
    return out.select("retailer", "category", "size_group", "g_retailer", "g_category", "g_size_group",
                      "n_rows", "n_sanction", "n_warning")


def extra_large_shortfall(spark: SparkSession, base_dir: str, segment: str = "Extra Large") -> DataFrame:
    """Per retailer: unavailable share of Extra Large rows minus that of all other rows."""
    rows = enriched(spark, base_dir)
    xl = F.col("size_group") == segment
    out = rows.groupBy("retailer").agg(
        F.count_if(xl).cast("long").alias("xl_rows"),
        F.count_if(xl & (F.col("is_available") == 0)).cast("long").alias("xl_unavailable"),
        F.count_if(~xl).cast("long").alias("other_rows"),
        F.count_if(~xl & (F.col("is_available") == 0)).cast("long").alias("other_unavailable"))
    gap = F.when((F.col("xl_rows") > 0) & (F.col("other_rows") > 0),
                 F.col("xl_unavailable") / F.col("xl_rows") - F.col("other_unavailable") / F.col("other_rows"))
    return out.withColumn("gap", gap.cast("double"))
