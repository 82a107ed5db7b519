"""Jobs over the history of listings: versions, prices known at a moment, and alternatives in stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.numbers import plain_number
from shelfspark.operators.enrich import content_id, enrich_listings
from shelfspark.operators.joins import broadcast_if_small
from shelfspark.operators.sequences import carry_forward, running_sums, with_previous
from shelfspark.plans.state import available_set, ingest_drop, latest_state
from shelfspark.session import new_output_dir
from shelfspark.sources import tables

# A change in any of these, or in the price, starts a new version of a listing.
VERSIONED_COLUMNS = ("retailer", "brand_name", "product_name", "description", "color", "total_sizes", "category", "subcategory")


# ---------------------------------------------------------------- versions

def listing_versions(listings: DataFrame) -> DataFrame:
    """One row per version of a listing: a span of fetches with the same price, offered sizes and product data.

    Of fetches at the same moment only the latest loaded counts.  A fetch
    without a readable price has the price of the fetch before it.  Fetches go
    through the steps as narrow rows, their texts as one hash; a listing with
    most of the fetches stays split among tasks.  The texts are joined to the
    first fetch of each version at the end.
    """
    texts = content_id(listings.select(*VERSIONED_COLUMNS))
    fetch = F.struct("request_id", plain_number(F.col("mrp")).alias("price"), texts.alias("texts"))
    fetches = (listings.groupBy("listing_id", "scraped_at")
                       .agg(F.max_by(fetch, F.struct("loaded_at", "request_id")).alias("fetch"))
                       .select("listing_id", "scraped_at", "fetch.*"))
    order = ("scraped_at",)
    fetches = carry_forward(fetches, "listing_id", order, "price")
    fetches = with_previous(fetches, "listing_id", order, ("scraped_at", "price", "texts"))
    same = (F.col("prev_scraped_at").isNotNull() & F.col("price").eqNullSafe(F.col("prev_price"))
            & (F.col("texts") == F.col("prev_texts")))
    starts = F.when(same, 0).otherwise(1)
    fetches = fetches.select("listing_id", "scraped_at", "request_id", "price", starts.alias("starts"),
                             starts.alias("version"), F.lit(1).alias("place"))
    versions = running_sums(fetches, "listing_id", order, ("version", "place")).filter("starts = 1").checkpoint()
    following = versions.select("listing_id", (F.col("version") - 1).alias("version"), F.col("scraped_at").alias("valid_to"),
                                F.col("place").alias("next_place"))
    versions = versions.join(following, ["listing_id", "version"], "left")
    n_fetches = F.coalesce("next_place", F.col("total_place") + 1) - F.col("place")
    versions = versions.select("request_id", "listing_id", F.col("version").cast("int").alias("version"),
                               F.col("scraped_at").alias("valid_from"), "valid_to", n_fetches.alias("n_fetches"), "price")
    first = listings.select("request_id", *VERSIONED_COLUMNS).join(versions.select("request_id"), "request_id", "left_semi")
    return versions.join(first.dropDuplicates(["request_id"]), "request_id").drop("request_id")


def listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned history of every listing, written as a table, to rebuild the catalog of any past moment."""
    return tables.write_parquet(listing_versions(tables.listings(spark, base_dir)), new_output_dir(spark, "listing_history"))


def known_prices(records: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each record's price with the one that its listing had at that moment.

    ``records`` has ``line_id``, ``listing_id``, ``scraped_at`` and ``mrp``;
    ``history`` the versions of listings.  Both are put in one order by time, in
    which each record takes the last version before it: no record is paired with
    more than one version, and a hot listing stays split among tasks.
    """
    known = F.struct("version", "price")
    none = F.lit(None)
    versions = history.select("listing_id", F.col("valid_from").alias("scraped_at"), F.lit(-1).cast("long").alias("line_id"),
                              none.cast("double").alias("drop_price"), known.alias("known"))
    asked = records.filter("listing_id is not null and scraped_at is not null").select(
        "listing_id", "scraped_at", "line_id", plain_number(F.col("mrp")).alias("drop_price"),
        none.cast(versions.schema["known"].dataType).alias("known"))
    events = versions.withColumn("asks", F.lit(0)).unionAll(asked.withColumn("asks", F.lit(1)))
    found = carry_forward(events, "listing_id", ("scraped_at", "asks", "line_id"), "known").filter("asks = 1")
    change = F.lit(100.0) * (F.col("drop_price") - F.col("known.price")) / F.when(F.col("known.price") != 0, F.col("known.price"))
    return found.select("line_id", "listing_id", "scraped_at", "drop_price", F.col("known.version").alias("known_version"),
                        F.col("known.price").alias("known_price"), change.alias("pct_change"))


def drop_price_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each price in a JSON drop beside the price known for its listing at that moment, to catch wrong ones early."""
    accepted, _ = ingest_drop(spark, base_dir, new_output_dir(spark, "listing_ingest"))
    return known_prices(accepted, listing_versions(tables.listings(spark, base_dir)))


# ---------------------------------------------------------------- alternatives

def alternatives_in_stock(sizes: DataFrame) -> DataFrame:
    """For each size that a listing has run out of, the cheapest comparable listing that has it.

    ``sizes`` has one row per ``listing_id`` and ``size`` with ``in_stock``,
    ``retailer``, ``sales_amount``, ``category``, ``subcategory`` and
    ``color_group``; comparable listings agree in the last three.  A listing that
    lacks a size is never among those that have it, so the best offer and the
    number of offers of each kind and size answer all: listings are not paired.
    """
    kind = ["category", "subcategory", "color_group", "size"]
    offers = (sizes.filter("in_stock and sales_amount is not null and category is not null").groupBy(*kind)
                   .agg(F.count(F.lit(1)).alias("n_alternatives"),
                        F.min(F.struct("sales_amount", "listing_id", "retailer")).alias("best")))
    offers = offers.select(*[F.col(c).alias(f"_{c}") for c in kind], "n_alternatives", "best")
    alike = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in kind]
    return sizes.filter("not in_stock").join(broadcast_if_small(offers), alike, "left").select(
        "listing_id", "size", F.coalesce("n_alternatives", F.lit(0)).alias("n_alternatives"),
        F.col("best.listing_id").alias("alt_listing_id"), F.col("best.retailer").alias("alt_retailer"),
        F.col("best.sales_amount").alias("alt_price"))


def in_stock_alternatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every size a listing has run out of, the cheapest comparable listing that has that size in stock."""
    state = latest_state(tables.listings(spark, base_dir))
    state = state.withColumn("stocked", available_set(F.col("available_size")))
    rows = enrich_listings(state, tables.brand_aliases(spark, base_dir), extra_columns=("stocked",))
    kept = ("listing_id", "size", "retailer", "sales_amount", "category", "subcategory", "color_group")
    sizes = rows.select(*kept, F.array_contains("stocked", F.col("size")).alias("in_stock")).distinct()
    return alternatives_in_stock(tables.write_parquet(sizes, new_output_dir(spark, "sizes_in_stock")))
