"""Jobs over stock and prices in time: how long sizes last, what sells out together, daily positions, real price cuts."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions.numbers import utc_date
from shelfspark.operators import sizes as Z
from shelfspark.operators.enrich import enrich_listings
from shelfspark.operators.joins import broadcast_if_small
from shelfspark.operators.sequences import with_previous
from shelfspark.plans.state import FETCH_ORDER, availability_change_events, available_set, price_change_events
from shelfspark.session import new_output_dir
from shelfspark.sources import tables

MICROS_PER_DAY = 86_400_000_000


# ---------------------------------------------------------------- how long sizes last

def stock_spells(fetches: DataFrame) -> DataFrame:
    """Each span of consecutive fetches in which a listing has a size in stock.

    ``fetches`` has one row per ``listing_id`` and ``scraped_at`` with the array
    ``stocked``.  A spell ends at the first fetch without the size
    (``sold_out``), or at the listing's last fetch if it never runs out.  Only
    sizes that come or go at a fetch become rows, and neither a listing's
    fetches nor a size's changes need to fit into one task.
    """
    fetches = with_previous(fetches, "listing_id", ("scraped_at",), ("stocked",))
    before = F.coalesce("prev_stocked", F.array().cast("array<string>"))

    def changed(sizes, comes: bool):
        return F.transform(sizes, lambda size: F.struct(size.alias("size"), F.lit(comes).alias("comes")))

    changes = F.concat(changed(F.array_except("stocked", before), True), changed(F.array_except(before, "stocked"), False))
    changes = fetches.select("listing_id", "scraped_at", F.inline(changes))
    # A size comes and goes in turns, so looking back from the end, the change before a start is its end.
    changes = changes.select(F.struct("listing_id", "size").alias("item"), (-F.unix_micros("scraped_at")).alias("back"),
                             "scraped_at", "comes")
    spells = with_previous(changes, "item", ("back",), ("scraped_at",), prefix="gone_").filter("comes")
    last = fetches.groupBy("listing_id").agg(F.max("scraped_at").alias("last_at"))
    spells = spells.select("item.listing_id", "item.size", F.col("scraped_at").alias("started_at"), "gone_scraped_at")
    return spells.join(last, "listing_id").select(
        "listing_id", "size", "started_at", F.coalesce("gone_scraped_at", "last_at").alias("ended_at"),
        F.col("gone_scraped_at").isNotNull().alias("sold_out"))


def survival_table(spells: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per ``size_group`` from spells of ``days`` that end ``sold_out`` or are still open.

    The windows run over one row per group and number of days.
    """
    lengths = spells.groupBy("size_group", "days").agg(
        F.count(F.lit(1)).alias("n_spells"), F.count_if("sold_out").alias("n_sold_out"))
    group = Window.partitionBy("size_group")
    longer = group.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    ends = lengths.withColumn("n_at_risk", F.sum("n_spells").over(longer)).filter("n_sold_out > 0")
    return ends.select("size_group", "days", "n_at_risk", "n_sold_out",
                       F.product(1 - F.col("n_sold_out") / F.col("n_at_risk")).over(shorter).alias("survival"))


def size_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long sizes of each size group stay in stock, counting those that have not sold out yet."""
    listings = tables.listings(spark, base_dir)
    latest = F.max_by("available_size", F.struct("loaded_at", "request_id"))
    fetches = listings.groupBy("listing_id", "scraped_at").agg(latest.alias("available_size"))
    spells = stock_spells(fetches.select("listing_id", "scraped_at", available_set(F.col("available_size")).alias("stocked")))
    spells = Z.filter_sizes(Z.with_size_group(Z.with_size_parts(spells)))
    micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    days = F.call_function("div", micros + MICROS_PER_DAY - 1, F.lit(MICROS_PER_DAY)).cast("int")
    return survival_table(spells.select("size_group", days.alias("days"), "sold_out"))


# ---------------------------------------------------------------- sizes that sell out together

def frequent_sets(baskets: DataFrame, items: str, min_share: float, min_count: int) -> DataFrame:
    """Sets of two or more values that occur together in enough of the arrays ``items``.

    A set counts if at least ``min_share`` of all arrays and at least
    ``min_count`` hold it.  Arrays have no repeated values.  ``lift`` compares
    the set's share with what independent values would have.
    """
    total = baskets.count()
    needed = int(min_share * total)
    if total and needed / total < min_share:
        needed += 1
    needed = max(min_count, needed)
    if needed > total:
        return baskets.sparkSession.createDataFrame([], "sizes string, n_sizes int, n_sellouts long, share double, lift double")
    # Half a row below the bound, so that rounding cannot raise it.
    model = FPGrowth(itemsCol=items, minSupport=max(0.0, (needed - 0.5) / total)).fit(baskets)
    found = tables.write_parquet(model.freqItemsets, new_output_dir(baskets.sparkSession, "frequent_sets"))
    single = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("item_share"))
    sets = found.filter(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq")
    parts = sets.select("items", "freq", F.explode("items").alias("item")).join(broadcast_if_small(single), "item")
    share = F.col("freq") / total
    return parts.groupBy("items", "freq").agg(F.product("item_share").alias("chance")).select(
        F.array_join("items", ",").alias("sizes"), F.size("items").alias("n_sizes"), F.col("freq").alias("n_sellouts"),
        share.alias("share"), (share / F.col("chance")).alias("lift"))


def size_sellout_sets(spark: SparkSession, base_dir: str, min_share: float = 0.01, min_sellouts: int = 5) -> DataFrame:
    """Sizes that sell out together at one listing, to restock them together."""
    gone = availability_change_events(spark, base_dir).filter(F.size("removed") > 0).select("removed")
    return frequent_sets(tables.write_parquet(gone, new_output_dir(spark, "sellouts")), "removed", min_share, min_sellouts)


# ---------------------------------------------------------------- daily positions

def daily_positions(states: DataFrame, last_day) -> DataFrame:
    """Sums per day of states that hold from ``day`` until the day before ``next_day`` (NULL: until ``last_day``).

    ``states`` has ``retailer``, ``size_group``, ``n_sizes`` and
    ``n_available``.  A state is added on its first day and taken off on the day
    of the next one, so no state is copied to all of its days.
    """
    measures = ("n_listings", "n_sizes", "n_available")

    def step(day: str, sign: int):
        return F.struct(F.col(day).alias("day"), F.lit(sign).cast("long").alias("n_listings"),
                        *[(sign * F.col(m)).alias(m) for m in measures[1:]])

    steps = states.select("retailer", "size_group", F.inline(F.array(step("day", 1), step("next_day", -1))))
    steps = steps.filter("day is not null").groupBy("retailer", "size_group", "day").agg(*[F.sum(m).alias(m) for m in measures])
    days = Window.partitionBy("retailer", "size_group").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(last_day).cast("date"))
    held = steps.select("retailer", "size_group", "day", until.alias("until"),
                        *[F.sum(m).over(days.rowsBetween(Window.unboundedPreceding, 0)).alias(m) for m in measures])
    held = held.filter("n_sizes > 0").withColumn("snapshot_date", F.explode(F.sequence("day", "until")))
    return held.select("snapshot_date", "retailer", "size_group", *measures,
                       (F.col("n_available") / F.col("n_sizes")).alias("share_available"))


def daily_stock_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock of each retailer and size group at the end of every UTC day, each listing as last seen; stored as a table."""
    listings = tables.listings(spark, base_dir)
    fetches = listings.select("listing_id", utc_date(F.col("scraped_at")).alias("day"), *FETCH_ORDER)
    last = fetches.groupBy("listing_id", "day").agg(F.max_by("request_id", F.struct(*FETCH_ORDER)).alias("request_id"))
    last = last.withColumn("back", -F.unix_date("day"))
    last = with_previous(last, "listing_id", ("back",), ("day",), prefix="next_").select("request_id", "day", "next_day")
    sizes = enrich_listings(listings, tables.brand_aliases(spark, base_dir))
    sizes = sizes.groupBy("request_id", "retailer", "size_group").agg(
        F.count(F.lit(1)).alias("n_sizes"), F.sum("is_available").alias("n_available"))
    last_day = listings.agg(utc_date(F.max("scraped_at"))).first()[0]
    return tables.write_parquet(daily_positions(sizes.join(last, "request_id"), last_day), new_output_dir(spark, "daily_stock"))


# ---------------------------------------------------------------- real price cuts

def checked_cuts(changes: DataFrame, days: int = 30) -> DataFrame:
    """Compare the new price of each cut with the lowest price in force during the ``days`` before it.

    ``changes`` are a listing's price changes.  A price was in force in that
    time exactly if it was replaced in it, or by the cut itself, so the old
    prices of recent changes tell all.  Changes are dealt by listing and block of
    ``days``, each with the block before: a listing with many is split.
    """
    span = days * MICROS_PER_DAY
    at = F.unix_micros("scraped_at")
    placed = changes.select("*", at.alias("at"), F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    placed = placed.withColumn("block", F.call_function("div", F.col("at"), F.lit(span)) + F.col("later"))
    recent = Window.partitionBy("listing_id", "block").orderBy("at").rangeBetween(1 - span, -1)
    moment = Window.partitionBy("listing_id", "block", "at").orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("recent_low", F.min("old_price").over(recent))
    placed = placed.withColumn("prior_low", F.least("recent_low", F.min("old_price").over(moment)))
    real = F.lit(100.0) * (F.col("prior_low") - F.col("new_price")) / F.when(F.col("prior_low") != 0, F.col("prior_low"))
    return placed.filter("later = 0 and new_price < old_price").select(
        "request_id", "listing_id", "scraped_at", "old_price", "new_price", "prior_low", real.alias("real_pct"))


def price_cut_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each price cut against the lowest price of the 30 days before, to tell discounts from prices raised first."""
    return checked_cuts(price_change_events(spark, base_dir))
