"""The enriched listing-size table: one row per surviving offered size of a distinct listing row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators import availability as A
from shelfspark.operators import sizes as Z
from shelfspark.operators import taxonomy as T
from shelfspark.operators.keys import dense_keys
from shelfspark.operators.quality import dedup_rows, require_columns

# Columns of the enriched table, in order.
ENRICHED_COLUMNS = (
    "request_id", "size_pos", "listing_id", "retailer", "brand_name", "sub_brand_name",
    "product_name", "color", "color_group", "category", "subcategory", "size", "size_number",
    "size_letter", "size_group", "is_available", "total_offered_items", "available_items",
    "availability_percentage", "status", "Warning_Sanction", "rating", "review_count", "sales_amount",
)

# Raw listing columns the enrichment needs; category and subcategory are optional.
REQUIRED_LISTING_COLUMNS = (
    "listing_id", "retailer", "brand_name", "product_name", "description", "color",
    "total_sizes", "available_size", "mrp", "rating", "review_count",
)

# Raw listing columns the enrichment reads.
LISTING_INPUT_COLUMNS = (
    "request_id", "listing_id", "retailer", "brand_name", "product_name", "description", "color",
    "total_sizes", "available_size", "mrp", "rating", "review_count", "category", "subcategory",
)

# Listing rows that are numbered as one group. They are wide, as each has its sizes in an array, and a task
# takes one group or several; large groups that fall to one task would not fit in its memory.
LISTINGS_PER_BUCKET = 10_000


def content_id(df: DataFrame):
    """Column: SHA-256 of the whole row as JSON (NULLs kept), equal exactly for equal rows."""
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    return F.sha2(row, 256)


def scored_listings(listings: DataFrame) -> DataFrame:
    """Listing-grain availability: split lists, counts, ratio and status (no explode)."""
    return A.with_availability(A.with_list_counts(Z.with_size_lists(listings)))


def classified_listings(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Listing-grain classification: canonical brand, category, subcategory, colour, measures.

    Everything that depends only on the listing runs here, once per listing
    row, before the size explode multiplies the rows.  A subcategory already
    computed by :func:`with_text_features` is kept.
    """
    df = T.with_canonical_brand(listings, aliases)
    df = T.with_category(df)
    if "description" in df.columns:
        df = T.with_subcategory(df)
    df = T.with_color_group(df)
    df = T.with_review_count(df)
    return T.with_sales_amount(df)


def listing_level(listings: DataFrame, aliases: DataFrame, dedup_key: str | None = "request_id",
                  extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct listing rows, scored and classified, with the columns the size stage needs.

    ``dedup_key`` identifies a whole row (None compares every column).  Only
    the columns the job needs are read, so the scan prunes the rest, and the
    description is reduced to its subcategory before the deduplication
    shuffle, so that shuffle carries narrow rows.
    """
    require_columns(listings, REQUIRED_LISTING_COLUMNS)
    if dedup_key is not None and dedup_key not in listings.columns:
        # No fetch id in the input: identify each whole row by a hash of its content,
        # so equal rows share an id and the size rows still get a stable identity.
        listings = listings.withColumn(dedup_key, content_id(listings))
    wanted = list(dict.fromkeys(LISTING_INPUT_COLUMNS + tuple(extra_columns)))
    present = [c for c in wanted if c in listings.columns]
    base = listings.select(*present) if dedup_key is not None else listings
    if dedup_key is not None:
        base = with_text_features(base)
    return distinct_level(dedup_rows(base, dedup_key), aliases)


def distinct_level(distinct: DataFrame, aliases: DataFrame) -> DataFrame:
    """Score and classify listing rows that are distinct already."""
    classified = classified_listings(scored_listings(distinct), aliases)
    return classified.drop("description", "total_sizes", "available_size", "mrp")


def numbered_records(records: DataFrame, fields: Sequence[str], number: str) -> DataFrame:
    """Records that differ in ``fields`` (NULLs equal), under their smallest ``number``, ready for ``distinct_level``.

    Whole records are compared by a hash of their content, taken before the
    description is reduced to a subcategory; so the shuffle carries narrow rows.
    ``request_id`` is the number as text.
    """
    present = [c for c in LISTING_INPUT_COLUMNS if c in fields and c != "request_id"]
    hashed = records.select(number, content_id(records.select(*fields)).alias("_content"), *present)
    rows = with_text_features(hashed)
    rows = rows.groupBy(*[c for c in rows.columns if c != number]).agg(F.min(number).alias(number))
    return rows.withColumn("request_id", F.col(number).cast("string")).drop("_content")


def with_text_features(rows: DataFrame) -> DataFrame:
    """Resolve the subcategory, the only rule reading the long description, and drop the description.

    Applied per raw row before deduplication: copies are identical, so they
    get identical results, and the deduplication shuffle no longer carries
    the free text (most of a listing row's bytes).
    """
    if "description" not in rows.columns:
        return rows
    return T.with_subcategory(rows).drop("description")


def size_level(listing_rows: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Explode listing rows to sizes; drop non-band, unknown and bra-excluded sizes; flag sanctions."""
    rows = Z.explode_size_entries(listing_rows, band_only=True).drop("_non_band")
    rows = Z.exclude_category_sizes(rows)
    rows = A.with_segment_sanction(rows)
    return rows.select(*ENRICHED_COLUMNS, *extra_columns)


def with_kept_sizes(listing_rows: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Listing rows with their sizes that :func:`size_level` keeps in one array, ``_sizes``, ready to be stored."""
    own = [c for c in ENRICHED_COLUMNS if c not in (*Z.ENTRY_COLUMNS, "Warning_Sanction")]
    return listing_rows.select(*own, *extra_columns, Z.kept_size_entries().alias("_sizes"))


def numbered_sizes(listing_rows: DataFrame, listings_per_bucket: int = LISTINGS_PER_BUCKET) -> DataFrame:
    """The stored ``with_kept_sizes`` rows that have sizes, with the first of their sizes' numbers in ``_first``.

    Size rows are numbered 1..N before they become rows: each listing row takes
    one number for each of its sizes.  So numbering shuffles listing rows only,
    which are several times fewer.
    """
    sized = listing_rows.withColumn("_n_sizes", F.size("_sizes")).filter("_n_sizes > 0")
    return dense_keys(sized, ("request_id",), "_first", listings_per_bucket, width="_n_sizes").drop("_n_sizes")


def numbered_size_level(numbered: DataFrame, key: str = "row_key", extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """The rows of :func:`size_level` from ``numbered_sizes`` rows, with their numbers in ``key``."""
    entries = F.transform("_sizes", lambda e, i: F.struct(
        *[e[name].alias(name) for name in Z.ENTRY_COLUMNS], (F.col("_first") + i).alias(key)))
    rows = numbered.select(*[c for c in numbered.columns if c not in ("_sizes", "_first")], F.inline(entries))
    return A.with_segment_sanction(rows).select(*ENRICHED_COLUMNS, *extra_columns, key)


def enrich_listings(listings: DataFrame, aliases: DataFrame, dedup_key: str | None = "request_id",
                    extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Raw listings to the enriched listing-size table.

    Steps: remove copies, score availability and classify at listing grain
    (once per listing, before the explode multiplies rows), explode the
    offered sizes, drop non-band and unknown sizes, drop sizes excluded for
    bras, flag Extra Large rows of poorly stocked listings.
    """
    return size_level(listing_level(listings, aliases, dedup_key, extra_columns), extra_columns)
