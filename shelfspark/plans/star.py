"""The catalog batch job and the star-schema jobs built on it.

The job reads the raw listings twice (NULL profile; deduplicate and
classify) and stores each stage once: listing level, then size rows with
their key.  The four CSV folders are projections of that one stored table,
so they agree on which row has which key.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import star as ST
from shelfspark.operators.enrich import (distinct_level, listing_level, numbered_records, numbered_size_level, numbered_sizes,
                                         with_kept_sizes)
from shelfspark.operators.quality import null_profile
from shelfspark.plans.catalog import size_share
from shelfspark.presets import BRAND_ALIASES
from shelfspark.session import new_output_dir
from shelfspark.sources import landing, tables
from shelfspark.sources.csv_star import STAR_TABLES, roundtrip_report, write_csv_tables

STAR_BUILD_COLUMNS = (
    "request_id", "size_pos", "sales_id", "product_id", "retailer_id", "size_id", "retailer",
    "brand_name", "sub_brand_name", "color", "product_name", "category", "subcategory", "size",
    "size_number", "size_letter", "size_group", "is_available", "rating", "review_count",
    "sales_amount", "total_offered_items", "available_items", "availability_percentage", "status",
    "Warning_Sanction",
)

# The same with the line that a record came from as its identity.
JSON_CATALOG_COLUMNS = ("line_id", "size_pos", *STAR_BUILD_COLUMNS[2:6], "listing_id", *STAR_BUILD_COLUMNS[6:])

ENTITY_STAR_COLUMNS = (
    "request_id", "size_pos", "sales_id", "product_id", "retailer_id", "size_id", "retailer",
    "brand_name", "sub_brand_name", "color", "product_name", "category", "subcategory", "size",
    "size_number", "size_letter", "size_group", "is_available", "status", "Warning_Sanction",
)


@dataclass
class CatalogRun:
    """Everything one run of the catalog job produced."""

    out_dir: str
    profile: DataFrame | None
    audit: DataFrame | None
    enriched: DataFrame
    keyed: DataFrame
    tables: dict[str, DataFrame]
    csv_paths: dict[str, str] = field(default_factory=dict)


def _quality_reports(listings: DataFrame, listing_rows: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """NULL profile and dedup audit; the profile's one scan also counts the raw rows."""
    profile = tables.write_parquet(null_profile(listings, row_count="_n_rows"), os.path.join(out_dir, "null_profile"))
    n_before, n_after = profile.select("_n_rows").first()[0], listing_rows.count()
    audit = listings.sparkSession.createDataFrame([(n_before, n_after, n_before - n_after)],
                                                  "n_before bigint, n_after bigint, n_removed bigint")
    return profile.drop("_n_rows"), tables.write_parquet(audit, os.path.join(out_dir, "dedup_audit"))


def build_star(listings: DataFrame, level: DataFrame, out_dir: str, export_csv: bool = True, audited: bool = True,
               extra_columns: tuple[str, ...] = ()) -> CatalogRun:
    """Classified listing rows (``level``) to a row-grain star schema stored under ``out_dir``.

    Steps: NULL profile and row count of the raw ``listings`` (one scan); the
    classified rows stored with the sizes that pass the filters; keys assigned;
    sizes exploded (stored with their key, which all four tables share); four CSV
    folders written from that table; dedup audit from the stored counts.  No step
    shuffles size rows: they are numbered while they are still listing rows.
    The profile reads every column; without ``audited`` there is none, nor an
    audit, and only the columns that the star needs are read.
    """
    listing_rows = tables.write_parquet(with_kept_sizes(level, extra_columns), os.path.join(out_dir, "listing_level"))
    profile, audit = _quality_reports(listings, listing_rows, out_dir) if audited else (None, None)
    sizes = numbered_size_level(numbered_sizes(listing_rows), extra_columns=extra_columns)
    stored = tables.write_parquet(sizes, os.path.join(out_dir, "listings_enriched"))
    enriched, keyed = stored.drop("row_key"), ST.row_grain_keys(stored)
    star = ST.row_grain_tables(keyed)
    run = CatalogRun(out_dir, profile, audit, enriched, keyed, star)
    if export_csv:
        run.csv_paths = write_csv_tables(star, os.path.join(out_dir, "csv"))
    return run


def run_catalog_job(spark: SparkSession, listings: DataFrame, aliases: DataFrame, out_dir: str,
                    export_csv: bool = True, audited: bool = True) -> CatalogRun:
    """Raw listings, copies removed, to a row-grain star schema stored under ``out_dir``; see :func:`build_star`."""
    return build_star(listings, listing_level(listings, aliases), out_dir, export_csv, audited)


def run_json_catalog(spark: SparkSession, lines: DataFrame, out_dir: str, aliases: DataFrame | None = None) -> CatalogRun:
    """Landing JSON ``lines`` to a row-grain star schema and its four CSV folders under ``out_dir``.

    Lines that are no JSON object are kept apart in ``out_dir/ingest``.  Records
    equal in every field count once, under their smallest ``line_id``.  Without
    ``aliases``, brands are looked up in the built-in dictionary.
    """
    accepted, _ = landing.store_ingest(lines, os.path.join(out_dir, "ingest"))
    if aliases is None:
        aliases = spark.createDataFrame(BRAND_ALIASES, "alias_key string, brand_name string, sub_brand_name string")
    fields = [name for name, _ in landing.LISTING_RECORD_FIELDS]
    level = distinct_level(numbered_records(accepted, fields, "line_id"), aliases)
    return build_star(accepted.select(*fields), level, out_dir, extra_columns=("line_id",))


def json_catalog_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch job from landing JSON lines to CSV tables, with the built-in brand dictionary; returns the keyed rows."""
    run = run_json_catalog(spark, tables.listing_json(spark, base_dir), new_output_dir(spark, "json_catalog"))
    return run.keyed.select(*JSON_CATALOG_COLUMNS)


def _run(spark: SparkSession, base_dir: str, export_csv: bool = True, audited: bool = False) -> CatalogRun:
    return run_catalog_job(spark, tables.listings(spark, base_dir), tables.brand_aliases(spark, base_dir),
                           new_output_dir(spark, "catalog"), export_csv, audited)


def catalog_star_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole batch job; returns the keyed enriched rows behind the four CSV tables."""
    return _run(spark, base_dir, audited=True).keyed.select(*STAR_BUILD_COLUMNS)


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row keys 1..N of the enriched size rows, repeatable across runs and partitionings."""
    run = _run(spark, base_dir, export_csv=False)
    return run.keyed.select("request_id", "size_pos", "row_key", "product_id", "retailer_id",
                            "size_id", "sales_id")


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension of the row-grain star schema."""
    return _run(spark, base_dir, export_csv=False).tables["dim_product"]


def dim_retailer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retailer dimension of the row-grain star schema."""
    return _run(spark, base_dir, export_csv=False).tables["dim_retailer"]


def dim_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size dimension of the row-grain star schema."""
    return _run(spark, base_dir, export_csv=False).tables["dim_size"]


def fact_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact table of the row-grain star schema."""
    return _run(spark, base_dir, export_csv=False).tables["fact_product_sales"]


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the four star tables as CSV folders; one row per table with its folder and row count."""
    run = _run(spark, base_dir)
    rows = [(name, run.csv_paths[name], run.tables[name].count()) for name in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, path string, n_rows bigint")


def star_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-read the exported CSV folders with declared schemas and count mismatches."""
    run = _run(spark, base_dir)
    return roundtrip_report(spark, run.tables, run.csv_paths)


# ---------------------------------------------------------------- reports over the star

def size_mix_report(star: dict[str, DataFrame]) -> DataFrame:
    """Share of fact rows per size group (fact joined to the size dimension)."""
    fact, dim = star["fact_product_sales"], star["dim_size"]
    joined = fact.select("size_id").join(dim.select("size_id", "size_group"), "size_id")
    return size_share(joined.select("size_group"))


def retailer_sanctions_report(star: dict[str, DataFrame], category: str | None = None) -> DataFrame:
    """Extra Large Sanction and Warning rows per retailer, optionally within one category."""
    fact = star["fact_product_sales"].select("retailer_id", "product_id", "Warning_Sanction")
    joined = fact.join(star["dim_retailer"], "retailer_id")
    if category is not None:
        products = star["dim_product"].filter(F.col("category") == category).select("product_id")
        joined = joined.join(products, "product_id", "left_semi")
    return joined.groupBy("retailer").agg(
        F.count_if(F.col("Warning_Sanction") == "Sanction").cast("long").alias("n_sanctions"),
        F.count_if(F.col("Warning_Sanction") == "Warning").cast("long").alias("n_warnings"),
    )


def bra_feature_share_report(star: dict[str, DataFrame], category: str = "Bras") -> DataFrame:
    """Share of each subcategory among fact rows of one category (NULL is its own group)."""
    products = star["dim_product"].filter(F.col("category") == category).select("product_id", "subcategory")
    joined = star["fact_product_sales"].select("product_id").join(products, "product_id")
    return size_share(joined.select("subcategory"), "subcategory")


def dealt_by_key(star: dict[str, DataFrame], dim: str, key: str) -> dict[str, DataFrame]:
    """A row-grain star whose fact table and ``dim`` are dealt out by ``key`` for their join.

    Every row has its own key, so shares are even.  Their number follows the
    number of rows: keys take few bytes, and shares cut by bytes would hold more
    rows than a task can sort in memory.
    """
    fact = star["fact_product_sales"]
    shares = tables.stored_buckets(fact.sparkSession, fact.count())
    return star | {name: star[name].repartition(shares, key) for name in ("fact_product_sales", dim)}


def size_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of inventory rows in each size group, from the star schema."""
    return size_mix_report(dealt_by_key(_run(spark, base_dir, export_csv=False).tables, "dim_size", "size_id"))


def retailer_sanctions(spark: SparkSession, base_dir: str, category: str | None = None) -> DataFrame:
    """Extra Large Sanction and Warning rows per retailer."""
    star = dealt_by_key(_run(spark, base_dir, export_csv=False).tables, "dim_retailer", "retailer_id")
    return retailer_sanctions_report(star, category)


def bra_feature_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each subcategory among size rows of category Bras."""
    return bra_feature_share_report(dealt_by_key(_run(spark, base_dir, export_csv=False).tables, "dim_product", "product_id"))


# ---------------------------------------------------------------- entity grain

def catalog_entity_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star schema in entity grain, stored as four tables; returns the rows denormalised."""
    out_dir = new_output_dir(spark, "catalog_entity")
    listing_rows = tables.write_parquet(
        with_kept_sizes(listing_level(tables.listings(spark, base_dir), tables.brand_aliases(spark, base_dir))),
        os.path.join(out_dir, "listing_level"))
    keyed = ST.listing_entity_keys(
        listing_rows, store=lambda df, name: tables.write_parquet(df, os.path.join(out_dir, name)))
    keyed = tables.write_parquet(keyed, os.path.join(out_dir, "keyed"))
    tables.write_parquet(ST.fact_table(keyed), os.path.join(out_dir, "fact_product_sales"))
    return keyed.select(*ENTITY_STAR_COLUMNS)
