"""Jobs over the raw listings: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the ``listings`` and ``brand_aliases`` tables.  Jobs are
lazy unless their docstring says they write a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.numbers import half_up_ratio
from shelfspark.operators import availability as A
from shelfspark.operators import sizes as Z
from shelfspark.operators import taxonomy as T
from shelfspark.operators.enrich import enrich_listings, scored_listings
from shelfspark.operators.quality import dedup_audit as _dedup_audit
from shelfspark.operators.quality import dedup_rows as _dedup_rows
from shelfspark.operators.quality import null_profile as _null_profile
from shelfspark.session import new_output_dir
from shelfspark.sources import tables

# Whole listing rows are copies exactly when their request ids are equal.
LISTING_KEY = "request_id"


def distinct_listings(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Each distinct listing row once, restricted to ``columns`` (request_id is always kept)."""
    raw = tables.listings(spark, base_dir)
    if columns is not None:
        raw = raw.select(*dict.fromkeys((LISTING_KEY,) + tuple(columns)))
    return _dedup_rows(raw, LISTING_KEY)


def _size_tokens(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Offered size tokens of distinct listing rows: cleaned, parsed, grouped and flagged."""
    df = distinct_listings(spark, base_dir, ("total_sizes", "available_size") + extra)
    return Z.explode_size_entries(Z.with_size_lists(df))


# ---------------------------------------------------------------- raw-row quality

def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count of every listings column over all raw rows, copies included."""
    return _null_profile(tables.listings(spark, base_dir))


def dedup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw listing row once, every column unchanged, its request id first."""
    df = distinct_listings(spark, base_dir)
    return df.select(LISTING_KEY, *[c for c in df.columns if c != LISTING_KEY])


def dedup_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw row count, distinct row count and copies removed, in one pass."""
    return _dedup_audit(tables.listings(spark, base_dir).select(LISTING_KEY), LISTING_KEY)


# ---------------------------------------------------------------- size lists

def split_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offered and available size texts as arrays of raw tokens, per distinct listing row."""
    df = Z.with_size_lists(distinct_listings(spark, base_dir, ("total_sizes", "available_size")))
    return df.select(LISTING_KEY, "offered_sizes", "available_sizes")


def join_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size arrays joined back with single commas; a NULL list becomes ''."""
    df = split_lists(spark, base_dir)
    return df.select(LISTING_KEY, F.concat_ws(",", "offered_sizes").alias("total_sizes"),
                     F.concat_ws(",", "available_sizes").alias("available_size"))


def explode_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per offered token with its position."""
    df = Z.explode_sizes(Z.with_size_lists(distinct_listings(spark, base_dir, ("total_sizes", "available_size"))))
    return df.select(LISTING_KEY, "size_pos", "raw_token")


def clean_size_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offered tokens normalised to ASCII letters and digits."""
    return _size_tokens(spark, base_dir).select(LISTING_KEY, "size_pos", "raw_token", "size")


def parse_size_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned sizes split into band number and letter suffix."""
    return _size_tokens(spark, base_dir).select(LISTING_KEY, "size_pos", "size", "size_number", "size_letter")


def size_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size group of every cleaned token, before any filter."""
    return _size_tokens(spark, base_dir).select(LISTING_KEY, "size_pos", "size", "size_group")


def filter_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band-style tokens with a known size group."""
    df = Z.keep_band_sizes(_size_tokens(spark, base_dir))
    return df.select(LISTING_KEY, "size_pos", "size", "size_number", "size_letter", "size_group")


def size_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each cleaned offered size is among the raw available tokens."""
    return _size_tokens(spark, base_dir).select(LISTING_KEY, "size_pos", "size", "is_available")


def size_token_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned size value with frequency, group and what the size filter does with it."""
    df = Z.explode_sizes(Z.with_size_lists(distinct_listings(spark, base_dir, ("total_sizes", "available_size"))))
    return Z.size_token_vocabulary(Z.with_clean_size(df).select("size"))


def size_run_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cups of a listing whose offered bands skip an even band inside their own range."""
    df = Z.with_size_lists(distinct_listings(spark, base_dir, ("listing_id", "retailer", "total_sizes",
                                                               "available_size")))
    df = df.withColumn("_entries", Z.size_entries())
    out = Z.size_run_gaps(df.select(LISTING_KEY, "listing_id", "retailer", "_entries"))
    return out.select(LISTING_KEY, "listing_id", "retailer", "cup", "min_band", "max_band", "missing_bands")


def available_not_offered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Available tokens that match no offered token of the same fetch."""
    df = Z.with_size_lists(distinct_listings(spark, base_dir, ("listing_id", "retailer", "total_sizes",
                                                               "available_size")))
    return Z.available_not_offered(df)


# ---------------------------------------------------------------- availability

def list_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw offered and available token counts per distinct listing row."""
    df = A.with_list_counts(Z.with_size_lists(distinct_listings(spark, base_dir, ("total_sizes", "available_size"))))
    return df.select(LISTING_KEY, "total_offered_items", "available_items")


def _scored(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    df = distinct_listings(spark, base_dir, ("total_sizes", "available_size") + extra)
    return scored_listings(df.filter(F.col("total_sizes").isNotNull()))


def availability_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Available / offered tokens per fetch, half-up to two decimals."""
    return _scored(spark, base_dir).select(LISTING_KEY, "availability_percentage")


def availability_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sanction / Warning / OK grade of each fetch's availability."""
    return _scored(spark, base_dir).select(LISTING_KEY, "availability_percentage", "status")


def segment_sanction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing Warning or Sanction carried onto its Extra Large size rows."""
    df = scored_listings(distinct_listings(spark, base_dir, ("total_sizes", "available_size")))
    df = A.with_segment_sanction(Z.keep_band_sizes(Z.explode_size_entries(df)))
    return df.select(LISTING_KEY, "size_pos", "size_group", "status", "Warning_Sanction")


def clean_availability_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Availability with both lists cleaned and empty tokens dropped."""
    df = distinct_listings(spark, base_dir, ("total_sizes", "available_size"))
    df = A.clean_availability(Z.with_size_lists(df.filter(F.col("total_sizes").isNotNull())))
    return df.select(LISTING_KEY, "n_offered", "n_available", "ratio")


def null_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review counts with implausible values (above one million) set to NULL."""
    df = T.with_review_count(distinct_listings(spark, base_dir, ("review_count",)))
    return df.select(LISTING_KEY, "review_count")


# ---------------------------------------------------------------- classification

def assign_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplied category, else the first matching product-name rule."""
    df = T.with_category(distinct_listings(spark, base_dir, ("product_name", "category")))
    return df.select(LISTING_KEY, "product_name", "category")


def assign_subcategory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplied subcategory, else the first rule matching name or description."""
    # Resolved per raw row before the deduplication, so the shuffle never carries descriptions.
    raw = tables.listings(spark, base_dir).select(LISTING_KEY, "product_name", "description", "subcategory")
    return _dedup_rows(T.with_subcategory(raw).select(LISTING_KEY, "subcategory"), LISTING_KEY)


def canonical_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical brand and sub-brand of each listing row through the alias dictionary."""
    df = T.with_canonical_brand(distinct_listings(spark, base_dir, ("brand_name",)),
                                tables.brand_aliases(spark, base_dir))
    return df.select(LISTING_KEY, "brand_name", "sub_brand_name")


def color_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Colour family of each listing row."""
    df = T.with_color_group(distinct_listings(spark, base_dir, ("color",)))
    return df.select(LISTING_KEY, "color", "color_group")


def exclude_category_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filtered size rows minus sizes excluded for bras and bralettes."""
    df = T.with_category(distinct_listings(spark, base_dir, ("total_sizes", "available_size",
                                                             "product_name", "category")))
    df = Z.keep_band_sizes(Z.explode_size_entries(Z.with_size_lists(df)))
    df = Z.exclude_category_sizes(df)
    return df.select(LISTING_KEY, "size_pos", "size", "category")


def unmapped_brand_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand spellings missing from the alias dictionary, by frequency."""
    df = distinct_listings(spark, base_dir, ("brand_name", "listing_id", "retailer"))
    return T.unmapped_brands(df, tables.brand_aliases(spark, base_dir))


def listing_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listing rows failing a required-field check, with the sorted reasons.

    Accepted and quarantined rows are written apart in one pass; the
    returned DataFrame reads the quarantine folder back.
    """
    from shelfspark.operators.quality import store_validated, validation_reasons

    out = new_output_dir(spark, "listing_validation")
    rows = distinct_listings(spark, base_dir)
    store_validated(rows, out)
    schema = validation_reasons(rows).schema
    quarantined = tables.read_parquet_or_empty(spark, f"{out}/outcome=quarantined", schema)
    return quarantined.select(LISTING_KEY, "listing_id", "reasons")


# ---------------------------------------------------------------- enriched table

def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched listing-size table, lazily (not written)."""
    return enrich_listings(tables.listings(spark, base_dir), tables.brand_aliases(spark, base_dir))


def listings_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched listing-size table, written once as Parquet for downstream reports."""
    out = new_output_dir(spark, "listings_enriched")
    enriched(spark, base_dir).write.parquet(out)
    return spark.read.parquet(out)


def size_share(rows: DataFrame, group: str = "size_group") -> DataFrame:
    """Rows per group and their share of all rows in percent, half-up to 2 decimals.

    The per-group counts are partial-aggregated before the shuffle; the total
    is a window over the few group rows, not over the data.
    """
    from pyspark.sql import Window

    counts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(group, "n_rows", half_up_ratio(F.col("n_rows"), total, 2, 100).alias("pct"))


def inventory_size_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of inventory rows in each size group, straight from the raw listings."""
    return size_share(enriched(spark, base_dir).select("size_group"))
