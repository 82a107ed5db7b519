"""A star schema over the current state of listings that later drops bring up to date in place."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.enrich import enrich_listings
from shelfspark.operators.joins import broadcast_if_small
from shelfspark.operators.keys import attach_key, new_entities
from shelfspark.operators.star import PRODUCT_ENTITY, RETAILER_ENTITY, SIZE_ENTITY
from shelfspark.operators.state import latest_per_key
from shelfspark.plans.state import ingest_drop, latest_state
from shelfspark.session import new_output_dir
from shelfspark.sources import tables
from shelfspark.streaming.upsert import read_table, upsert_into

# Dimension, the columns that make an entity, and its key.
DIMENSIONS = (("dim_product", PRODUCT_ENTITY, "product_id"), ("dim_retailer", RETAILER_ENTITY, "retailer_id"),
              ("dim_size", SIZE_ENTITY, "size_id"))
# What the state of a listing must hold for its star rows.
STATE_COLUMNS = ("listing_id", "retailer", "brand_name", "product_name", "description", "color", "total_sizes", "available_size",
                 "mrp", "rating", "review_count", "category", "subcategory", "scraped_at")
MEASURES = ("is_available", "sales_amount", "rating", "review_count", "total_offered_items", "available_items",
            "availability_percentage", "status", "Warning_Sanction")
REFRESHED_COLUMNS = (
    "listing_id", "size_pos", "origin", "product_id", "retailer_id", "size_id", "product_is_new", "retailer_is_new", "size_is_new",
    "retailer", "brand_name", "sub_brand_name", "color", "product_name", "category", "subcategory", "size", "size_number",
    "size_letter", "size_group", "is_available", "sales_amount", "availability_percentage", "status", "Warning_Sanction")


@dataclass
class ListingStar:
    """Three dimensions and a fact in ``folder``, with one state per listing; ``buckets`` divide the fact by listing.

    A dimension row has ``is_new``: 0 for the first star's entities, 1 for those
    that came later.  A listing without any size row has one fact row, whose
    ``size_pos`` is NULL, so that the fact knows every listing's last fetch.
    """

    spark: SparkSession
    folder: str
    aliases: DataFrame
    buckets: int

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def dimension(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def all_listings(self) -> DataFrame:
        return read_table(self.spark, self.path("fact_product_sales"))

    def fact(self) -> DataFrame:
        return self.all_listings().filter("size_pos is not null")

    def put(self, states: DataFrame, origin: str) -> None:
        """Replace the fact rows of the listings in ``states``, and add the entities that no dimension has yet.

        Entities are appended and fact rows change in the buckets of these
        listings only.  The same states again change nothing.
        """
        states = tables.write_parquet(states, self.path(f"changes/{uuid.uuid4().hex}"))
        source = states.withColumn("request_id", F.col("listing_id").cast("string"))
        rows = tables.write_parquet(enrich_listings(source, self.aliases), self.path(f"changes/{uuid.uuid4().hex}"))
        keyed = rows
        for name, entity, key in DIMENSIONS:
            fresh = new_entities(rows, self.dimension(name), entity, key)
            fresh = fresh.withColumn("is_new", F.lit(int(origin != "current")))
            if not fresh.isEmpty():
                fresh.write.mode("append").parquet(self.path(name))
            keyed = attach_key(keyed, self.dimension(name), entity, key)
        keyed = keyed.select("listing_id", "size_pos", *[key for *_, key in DIMENSIONS], *MEASURES)
        facts = states.select("listing_id", "scraped_at").join(keyed, "listing_id", "left").withColumn("origin", F.lit(origin))
        upsert_into(facts, self.path("fact_product_sales"), self.path(f"changes/{uuid.uuid4().hex}"), ["listing_id"], self.buckets)

    def refresh(self, records: DataFrame) -> None:
        """Take in the records of a drop (``line_id`` and the listing fields) that are no older than what is known.

        Of several records of a listing the latest counts, of equally late ones
        the one with the greatest ``line_id``.
        """
        usable = records.filter("listing_id is not null and scraped_at is not null").select("line_id", *STATE_COLUMNS)
        latest = latest_per_key(usable, "listing_id", ("scraped_at", "line_id"))
        known = self.all_listings().select("listing_id", F.col("scraped_at").alias("known_at")).distinct()
        newer = latest.join(known, "listing_id", "left").filter("known_at is null or scraped_at >= known_at")
        self.put(newer.select(*STATE_COLUMNS), "drop")

    def joined(self) -> DataFrame:
        """The fact with each row's entities."""
        rows = self.fact()
        for name, entity, key in DIMENSIONS:
            dim = self.dimension(name)
            attributes = [c for c in entity if c != "is_available"]
            rows = rows.join(broadcast_if_small(dim.select(key, *attributes, F.col("is_new").alias(key.replace("_id", "_is_new")))), key)
        return rows


def build_listing_star(states: DataFrame, aliases: DataFrame, folder: str) -> ListingStar:
    """Store the first star of the listings in ``states`` in the new ``folder``."""
    spark = states.sparkSession
    star = ListingStar(spark, folder, aliases, tables.stored_buckets(spark, states.count()))
    empty = enrich_listings(states.limit(0).withColumn("request_id", F.lit("")), aliases)
    for name, entity, key in DIMENSIONS:
        empty.select(*entity, F.lit(0).cast("long").alias(key), F.lit(0).alias("is_new")).write.parquet(star.path(name))
    star.put(states.select(*STATE_COLUMNS), "current")
    return star


def catalog_star_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The star of all listings brought up to date with the next JSON drop, with every key kept that was handed out."""
    folder = new_output_dir(spark, "listing_star")
    states = latest_state(tables.listings(spark, base_dir), STATE_COLUMNS)
    star = build_listing_star(states, tables.brand_aliases(spark, base_dir), folder)
    accepted, _ = ingest_drop(spark, base_dir, os.path.join(folder, "drop"))
    star.refresh(accepted)
    return star.joined().select(*REFRESHED_COLUMNS)
