"""Discovery jobs: same-product groups, alias proposals, learned categories, text clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.numbers import plain_number
from shelfspark.operators import taxonomy as T
from shelfspark.operators.learning import category_model, predict_category, text_clusters
from shelfspark.operators.matching import propose_aliases, same_product_groups, same_product_price_spread
from shelfspark.plans.catalog import distinct_listings
from shelfspark.plans.state import latest_state
from shelfspark.sources import tables

# Listings whose id falls in this residue class (mod 5) are held out from training.
HOLDOUT_MODULUS = 5


def cross_retailer_product_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that are the same product (brand, colour family, name key), grouped across retailers."""
    state = latest_state(tables.listings(spark, base_dir), ("retailer", "brand_name", "product_name", "color"))
    state = T.with_color_group(T.with_canonical_brand(state, tables.brand_aliases(spark, base_dir)))
    return same_product_groups(state)


def cross_retailer_price_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest list-price range of each same-product group across retailers, with the cheapest offer."""
    state = latest_state(tables.listings(spark, base_dir),
                         ("retailer", "brand_name", "product_name", "color", "mrp"))
    state = T.with_color_group(T.with_canonical_brand(state, tables.brand_aliases(spark, base_dir)))
    return same_product_price_spread(state.withColumn("price", plain_number(F.col("mrp"))))


def brand_alias_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmapped brand spellings with the most similar dictionary entry as a proposed alias."""
    rows = distinct_listings(spark, base_dir, ("brand_name", "listing_id", "retailer"))
    aliases = tables.brand_aliases(spark, base_dir)
    return propose_aliases(T.unmapped_brands(rows, aliases), aliases)


def split_labelled(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled latest-state rows split into (training, holdout) by listing_id residue."""
    labelled = state.filter(F.col("category").isNotNull())
    holdout = F.pmod(F.col("listing_id"), F.lit(HOLDOUT_MODULUS)) == 0
    return labelled.filter(~holdout), labelled.filter(holdout)


def learned_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category predicted from the product name for every latest-state listing."""
    state = latest_state(tables.listings(spark, base_dir), ("product_name", "category"))
    training, _ = split_labelled(state)
    model = category_model(training)
    return predict_category(model, state).select("listing_id", "predicted")


def listing_text_clusters(spark: SparkSession, base_dir: str, k: int = 40) -> DataFrame:
    """Latest-state listings clustered by product-name text, with cluster size and brand spread."""
    state = latest_state(tables.listings(spark, base_dir), ("brand_name", "product_name"))
    state = T.with_canonical_brand(state, tables.brand_aliases(spark, base_dir))
    clustered = text_clusters(state, k=k)
    stats = clustered.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.countDistinct("brand_name").alias("n_brands"))
    return clustered.join(stats, "cluster_id").select(
        "listing_id", "brand_name", "product_name", F.col("cluster_id").cast("int"), "cluster_size", "n_brands")
