"""Jobs over listing state: latest fetch, JSON drops, change events, state reports."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions.numbers import plain_number
from shelfspark.functions.sizes import clean_size_token, split_size_list
from shelfspark.operators import taxonomy as T
from shelfspark.operators.sequences import with_previous
from shelfspark.operators.state import latest_per_key, merge_latest
from shelfspark.plans.catalog import LISTING_KEY, distinct_listings
from shelfspark.session import new_output_dir
from shelfspark.sources import landing, tables

LISTING_COLUMNS = (
    "listing_id", "retailer", "brand_name", "product_name", "description", "color", "total_sizes",
    "available_size", "mrp", "rating", "review_count", "category", "subcategory", "url", "image_urls",
    "scraped_at", "loaded_at", "request_id",
)
FETCH_ORDER = ("scraped_at", "loaded_at", "request_id")
MERGED_COLUMNS = (
    "listing_id", "retailer", "brand_name", "product_name", "description", "color", "total_sizes",
    "available_size", "mrp", "rating", "review_count", "category", "subcategory", "url", "scraped_at",
)


# ---------------------------------------------------------------- latest state

def latest_state(listings: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Most recent fetch per listing_id (ties: later load, then greater request id).

    ``columns`` restricts the output to those listing columns (listing_id
    always comes first).  Selecting them before the aggregate matters: the
    latest row travels through the shuffle as one struct, and Spark cannot
    prune fields inside an aggregate's argument afterwards.
    """
    wanted = LISTING_COLUMNS if columns is None else ("listing_id",) + tuple(c for c in columns if c != "listing_id")
    carried = tuple(dict.fromkeys(wanted + FETCH_ORDER))
    latest = latest_per_key(listings.select(*carried), "listing_id", FETCH_ORDER)
    return latest.select(*wanted)


def point_table(spark: SparkSession, table_name: str, version: DataFrame, version_name: str) -> DataFrame:
    """Make ``table_name`` the stored version ``version_name``: a metadata swap, no data moved.

    Versions are external tables, so dropping the old name keeps its files;
    readers of ``table_name`` see the new version from the next query on.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.sql(f"ALTER TABLE {version_name} RENAME TO {table_name}")
    return spark.table(table_name)


def store_latest_state(spark: SparkSession, listings: DataFrame, path: str,
                       table_name: str | None = None) -> DataFrame:
    """Write the latest state as a table bucketed on listing_id and return it.

    Bucketing lets later merges and joins on listing_id read the state in
    place instead of shuffling it.  With ``table_name`` the state is also
    registered under that stable name.
    """
    state = latest_state(listings)
    buckets = tables.stored_buckets(spark, state.count())
    name = f"listing_state_{uuid.uuid4().hex[:12]}"
    stored = tables.write_bucketed(state, path, name, "listing_id", buckets)
    return point_table(spark, table_name, stored, name) if table_name else stored


def listing_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of each listing, written as a table keyed by listing_id."""
    return store_latest_state(spark, tables.listings(spark, base_dir), new_output_dir(spark, "listing_state"))


# ---------------------------------------------------------------- JSON drops

def json_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing lines read as raw JSON files with Spark's default inference and corrupt-record column."""
    path = landing.write_json_lines(tables.listing_json(spark, base_dir), new_output_dir(spark, "landing_json"))
    # Spark refuses queries on raw JSON that use the corrupt-record column only, so the rows are stored.
    raw = tables.write_parquet(landing.read_raw_json(spark, path), new_output_dir(spark, "landing_scan"))
    wanted = {"listing_id": "bigint", "retailer": "string", "brand_name": "string", "mrp": "string",
              "rating": "string", "_corrupt_record": "string"}
    return raw.select(*[(F.col(c) if c in raw.columns else F.lit(None)).cast(t).alias(c) for c, t in wanted.items()])


def ingest_drop(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse the landing lines; store accepted records and quarantined lines as two tables."""
    return landing.store_ingest(tables.listing_json(spark, base_dir), out_dir)


def listing_json_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted landing records with the declared listing schema; rejects go to quarantine."""
    accepted, _ = ingest_drop(spark, base_dir, new_output_dir(spark, "listing_ingest"))
    return accepted


def drop_field_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of the JSON drop with the types they come in, to see missing, new and changed ones before the merge."""
    return landing.field_types(tables.listing_json(spark, base_dir))


def upsert_drop(spark: SparkSession, state: DataFrame, accepted: DataFrame, path: str,
                table_name: str | None = None) -> DataFrame:
    """Merge accepted drop records into ``state``, storing the result as the next state version.

    With ``table_name`` (the state's stable name) the name is repointed to
    the new version, so the merge lands in that table.  Earlier versions
    stay on disk untouched, which also makes a failed merge harmless.
    """
    drop = accepted.filter(F.col("listing_id").isNotNull() & F.col("scraped_at").isNotNull())
    # The merged table keeps all columns of the state; what a drop does not tell is NULL.
    kept = [f for f in state.schema.fields if f.name != "origin"]
    known = {f.name: F.col(f.name) if f.name in drop.columns else F.lit(None).cast(f.dataType) for f in kept}
    merged = merge_latest(state, drop.withColumns(known), "listing_id", list(known))
    # Sized from the stored state (a metadata count), so the next merge reads it in place too.
    buckets = tables.stored_buckets(spark, state.count())
    name = f"listing_state_{uuid.uuid4().hex[:12]}"
    stored = tables.write_bucketed(merged, path, name, "listing_id", buckets)
    return point_table(spark, table_name, stored, name) if table_name else stored


def listing_drop_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed JSON drop merged into the current listing state (stored as the next version)."""
    root = new_output_dir(spark, "listing_state")
    table = f"listing_state_{os.path.basename(root)[:12]}"
    state = store_latest_state(spark, tables.listings(spark, base_dir), os.path.join(root, "v1"), table)
    accepted, _ = ingest_drop(spark, base_dir, os.path.join(root, "drop"))
    merged = upsert_drop(spark, state, accepted, os.path.join(root, "v2"), table)
    return merged.select(*MERGED_COLUMNS, "origin")


# ---------------------------------------------------------------- change events

def price_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """List-price changes between consecutive priced fetches of a listing."""
    df = distinct_listings(spark, base_dir, ("listing_id", "scraped_at", "mrp"))
    priced = df.select("listing_id", LISTING_KEY, "scraped_at", plain_number(F.col("mrp")).alias("price"))
    priced = priced.filter(F.col("price").isNotNull())
    seq = with_previous(priced, "listing_id", ("scraped_at", LISTING_KEY), ("price",))
    changed = seq.filter(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
    return changed.select(
        "listing_id", LISTING_KEY, "scraped_at", F.col("prev_price").alias("old_price"),
        F.col("price").alias("new_price"),
        F.when(F.col("prev_price") != 0,
               F.lit(100.0) * (F.col("price") - F.col("prev_price")) / F.col("prev_price")).alias("pct_change"))


def available_set(col) -> "F.Column":
    """Sorted distinct cleaned non-empty available tokens; a NULL list is the empty set."""
    tokens = F.coalesce(split_size_list(col), F.array().cast("array<string>"))
    cleaned = F.filter(F.transform(tokens, clean_size_token), lambda t: t != "")
    return F.array_sort(F.array_distinct(cleaned))


def availability_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetches whose cleaned available-size set differs from the listing's previous fetch."""
    df = distinct_listings(spark, base_dir, ("listing_id", "scraped_at", "available_size"))
    sets = df.select("listing_id", LISTING_KEY, "scraped_at", available_set(F.col("available_size")).alias("avail"))
    seq = with_previous(sets, "listing_id", ("scraped_at", LISTING_KEY), ("avail", "scraped_at"))
    changed = seq.filter(F.col("prev_scraped_at").isNotNull() & (F.col("avail") != F.col("prev_avail")))
    return changed.select(
        "listing_id", "scraped_at", LISTING_KEY, "prev_scraped_at",
        F.array_sort(F.array_except("avail", "prev_avail")).alias("added"),
        F.array_sort(F.array_except("prev_avail", "avail")).alias("removed"))


# ---------------------------------------------------------------- state reports

def _priced_categories(state: DataFrame) -> DataFrame:
    df = T.with_category(state.select("listing_id", "product_name", "category", "mrp"))
    return df.select("listing_id", "category", plain_number(F.col("mrp")).alias("price"))


def exact_median_by(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for even counts).

    Works on the value histogram (group, value, count), which partial
    aggregation keeps as small as the number of distinct values, instead of
    collecting every value of a hot group into one task.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w_total = Window.partitionBy(group)
    w_cum = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumns({"_n": F.sum("_c").over(w_total), "_cum": F.sum("_c").over(w_cum)})
    ranked = ranked.withColumn("_lo_rank", F.call_function("div", F.col("_n") + 1, F.lit(2)))
    ranked = ranked.withColumn("_hi_rank", F.call_function("div", F.col("_n"), F.lit(2)) + 1)

    def first_at(rank: str):
        return F.min(F.when(F.col("_cum") >= F.col(rank), F.col(value)))

    return ranked.groupBy(group).agg(((first_at("_lo_rank") + first_at("_hi_rank")) / 2).alias("median_price"))


def category_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """List-price distribution per category over the latest fetch of each listing."""
    priced = _priced_categories(latest_state(tables.listings(spark, base_dir),
                                             ("product_name", "category", "mrp")))
    stats = priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.avg("price").alias("avg_price"))
    medians = exact_median_by(priced, "category", "price")
    out = stats.join(medians, stats["category"].eqNullSafe(medians["category"]), "left")
    return out.select(stats["category"], "n_listings", "n_priced", "min_price", "max_price", "avg_price",
                      "median_price")


def brand_price_levels(priced: DataFrame) -> DataFrame:
    """Median ``price`` per ``brand_name`` and ``category``, relative to the category's median.

    Rows without a price are ignored.  A NULL category is its own group; rows
    without a brand count only towards their category.
    """
    branded = priced.filter("brand_name is not null and price is not null")
    branded = branded.select(F.struct("brand_name", "category").alias("line"), "price")
    counts = branded.groupBy("line").agg(F.count(F.lit(1)).alias("n_priced"))
    medians = exact_median_by(branded, "line", "price").withColumnRenamed("line", "median_of")
    levels = exact_median_by(priced, "category", "price").select(
        F.col("category").alias("level_of"), F.col("median_price").alias("category_median"))
    out = counts.join(medians, F.col("line").eqNullSafe(F.col("median_of")))
    out = out.join(levels, F.col("line.category").eqNullSafe(F.col("level_of")))
    index = F.when(F.col("category_median") != 0, F.col("median_price") / F.col("category_median"))
    return out.select("line.brand_name", "line.category", "n_priced", "median_price", "category_median",
                      index.alias("price_index"))


def brand_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each canonical brand's median latest list price in a category, relative to the whole category's."""
    state = latest_state(tables.listings(spark, base_dir), ("brand_name", "product_name", "category", "mrp"))
    state = T.with_category(T.with_canonical_brand(state, tables.brand_aliases(spark, base_dir)))
    priced = state.select("brand_name", "category", plain_number(F.col("mrp")).alias("price"))
    return brand_price_levels(tables.write_parquet(priced, new_output_dir(spark, "brand_prices")))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate list-price quartiles per category over all distinct fetches.

    ``percentile_approx`` keeps a mergeable sketch per group, so each task
    summarises its rows and only sketches are shuffled.
    """
    df = T.with_category(distinct_listings(spark, base_dir, ("product_name", "category", "mrp")))
    priced = df.select("category", plain_number(F.col("mrp")).alias("price")).filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], 10000)
    agg = priced.groupBy("category").agg(F.count(F.lit(1)).alias("n_priced"), q.alias("_q"))
    return agg.select("category", "n_priced", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def approx_distinct_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct cleaned size tokens and listings per retailer (HLL sketches)."""
    df = distinct_listings(spark, base_dir, ("listing_id", "retailer", "total_sizes"))
    tokens = df.select("retailer", "listing_id",
                       F.explode(split_size_list(F.col("total_sizes"))).alias("raw_token"))
    tokens = tokens.withColumn("size", clean_size_token(F.col("raw_token")))
    # The sketch ignores empty strings, but '' is a real cleaned size: prefix every value.
    sketches = tokens.groupBy("retailer").agg(F.hll_sketch_agg(F.concat(F.lit("#"), "size"), 14).alias("_s"),
                                              F.hll_sketch_agg("listing_id", 14).alias("_l"))
    return sketches.select("retailer", F.hll_sketch_estimate("_s").alias("approx_sizes"),
                           F.hll_sketch_estimate("_l").alias("approx_listings"))


def top_brands_per_retailer(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` canonical brands with most distinct listings at each retailer, ties included."""
    state = latest_state(tables.listings(spark, base_dir), ("retailer", "brand_name"))
    branded = T.with_canonical_brand(state, tables.brand_aliases(spark, base_dir))
    counts = (branded.filter(F.col("retailer").isNotNull() & F.col("brand_name").isNotNull())
                     .groupBy("retailer", "brand_name").agg(F.countDistinct("listing_id").alias("n_listings")))
    ranked = counts.withColumn("rnk", F.rank().over(Window.partitionBy("retailer").orderBy(F.desc("n_listings"))))
    return ranked.filter(F.col("rnk") <= top).select("retailer", "brand_name", "n_listings",
                                                     F.col("rnk").cast("int"))


def stratified_listing_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    """Latest listing states of known retailers, each kept independently with probability ``fraction``.

    The draw is a hash of (listing_id, seed), so the same seed selects the
    same listings whatever the partitioning, and every retailer is sampled
    at the same rate without collecting anything per retailer.
    """
    state = latest_state(tables.listings(spark, base_dir), ("retailer",))
    draw = F.pmod(F.xxhash64(F.col("listing_id"), F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return state.filter(F.col("retailer").isNotNull() & (draw < fraction))


def size_stock_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct fetch and distinct cleaned offered size: whether it is in stock (cleaned match)."""
    df = distinct_listings(spark, base_dir, ("listing_id", "scraped_at", "total_sizes", "available_size"))
    offered = F.array_distinct(F.filter(F.transform(split_size_list(F.col("total_sizes")), clean_size_token),
                                        lambda t: t != ""))
    rows = df.select("listing_id", LISTING_KEY, "scraped_at", available_set(F.col("available_size")).alias("_avail"),
                     F.explode(offered).alias("size"))
    return rows.select("listing_id", "size", "scraped_at", LISTING_KEY,
                       F.array_contains("_avail", F.col("size")).alias("in_stock"))


def stockout_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans in which an offered size of a listing stays out of stock across consecutive fetches.

    A size's fetches are ordered by (scraped_at, request_id); an episode
    starts at a fetch where it is out of stock after being in stock (or at
    its first fetch) and ends at the next fetch where it is back in stock.
    Only the flips are kept, and flips alternate start/end, so each end's
    previous flip is its start.  Episodes still open have NULL ends.
    """
    flags = size_stock_flags(spark, base_dir).withColumn(
        "_key", F.concat_ws("\u0000", F.col("listing_id").cast("string"), F.col("size")))
    seq = with_previous(flags, "_key", ("scraped_at", LISTING_KEY), ("in_stock",))
    flips = seq.filter(F.col("prev_in_stock").isNull() & ~F.col("in_stock")
                       | (F.col("prev_in_stock") != F.col("in_stock")))
    flips = flips.select("_key", "listing_id", "size", "scraped_at", LISTING_KEY, "in_stock")
    paired = with_previous(flips, "_key", ("scraped_at", LISTING_KEY), ("scraped_at", "in_stock"))
    closed = paired.filter(F.col("in_stock") & (F.col("prev_in_stock") == F.lit(False))).select(
        "listing_id", "size", F.col("prev_scraped_at").alias("started_at"), F.col("scraped_at").alias("ended_at"))
    last = latest_per_key(flips.select("_key", "listing_id", "size", "scraped_at", LISTING_KEY, "in_stock"),
                          "_key", ("scraped_at", LISTING_KEY))
    open_ = last.filter(~F.col("in_stock")).select(
        "listing_id", "size", F.col("scraped_at").alias("started_at"), F.lit(None).cast("timestamp").alias("ended_at"))
    episodes = closed.unionByName(open_)
    hours = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(3_600_000_000.0)
    return episodes.select("listing_id", "size", "started_at", "ended_at", hours.alias("hours_out"),
                           F.col("ended_at").isNull().alias("ongoing"))


def retailer_assortment_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per retailer and category: listings and how many distinct band sizes each offers (latest state).

    Band sizes are offered tokens that survive the size filter, counted per
    listing with array functions inside the row; one grouped aggregate
    follows, partial per task.
    """
    from shelfspark.operators import sizes as Z

    state = latest_state(tables.listings(spark, base_dir),
                         ("retailer", "product_name", "category", "total_sizes", "available_size"))
    df = Z.with_size_lists(T.with_category(state))
    band = F.filter(Z.size_entries(), lambda e: ~e["_non_band"] & (e["size_group"] != "Unknown"))
    n_sizes = F.coalesce(F.array_size(F.array_distinct(F.transform(band, lambda e: e["size"]))), F.lit(0))
    per = df.select("retailer", "category", n_sizes.alias("n_sizes"))
    return per.groupBy("retailer", "category").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg("n_sizes").alias("avg_band_sizes"),
        F.max("n_sizes").cast("long").alias("max_band_sizes"))
