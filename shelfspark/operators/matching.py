"""Matching listings and brand spellings by text keys and string similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import broadcast_if_small

# Accented letters folded to ASCII before comparing brand spellings.
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüñçý"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuuncy"


def product_key(name, brand) -> F.Column:
    """Name lower-cased with the brand removed, non-alphanumerics dropped, words sorted."""
    lowered = F.lower(name)
    without_brand = F.when(brand.isNotNull() & (brand != ""), F.replace(lowered, F.lower(brand), F.lit(""))) \
        .otherwise(lowered)
    words = F.transform(F.split(without_brand, r"\s+"), lambda w: F.regexp_replace(w, r"[^\p{L}\p{Nd}]", ""))
    return F.array_join(F.array_sort(F.filter(words, lambda w: w != "")), " ")


def same_product_groups(listings: DataFrame, min_size: int = 2) -> DataFrame:
    """Group listings whose (brand_name, color_group, product key) are equal.

    Links are equalities of one key, so the connected components are exactly
    the key groups: one grouped aggregate finds them, with no iteration and
    no listing pairs.  A hot key is reduced map-side like any aggregate.
    Returns listing_id, group_id (smallest listing_id of the group) and
    n_retailers (distinct non-NULL retailers) for groups of ``min_size``+.
    ``listings`` holds one row per listing (a latest-state table).
    """
    keyed = (listings.filter(F.col("brand_name").isNotNull() & F.col("product_name").isNotNull())
                     .withColumn("_key", product_key(F.col("product_name"), F.col("brand_name"))))
    key = ["brand_name", "color_group", "_key"]
    groups = keyed.groupBy(*key).agg(
        F.min("listing_id").alias("group_id"),
        F.count(F.lit(1)).alias("_n"),
        F.countDistinct("retailer").alias("n_retailers"))
    groups = groups.filter(F.col("_n") >= min_size)
    # One row per group: AQE broadcasts them when they are few bytes, else it splits the
    # partition of a very large group.
    members = keyed.select("listing_id", *key).join(groups, key)
    return members.select("listing_id", "group_id", "n_retailers")


def normalised_spelling(col) -> F.Column:
    """Lower-case, accents folded, everything but letters and digits (of any script) removed."""
    return F.regexp_replace(F.translate(F.lower(col), ACCENTED, UNACCENTED), r"[^\p{L}\p{M}\p{Nd}]", "")


def _trigrams(col) -> F.Column:
    padded = F.concat(F.lit("^"), col, F.lit("$"))
    n = F.length(padded)
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))),
                                        lambda i: F.substring(padded, i, 3)))


def propose_aliases(unmapped: DataFrame, aliases: DataFrame, min_similarity: float = 0.4) -> DataFrame:
    """Best dictionary entry for each unmapped brand key, by trigram similarity.

    Candidates come from an equi-join on shared character trigrams of the
    normalised spellings, so each key meets only entries it shares a
    trigram with, never the whole dictionary.  Similarity is the Jaccard
    index of the trigram sets; ties go to the smaller edit distance, then
    the alias key.  Keys without a candidate above ``min_similarity`` get
    NULL proposals.
    """
    dict_side = aliases.select(
        F.col("alias_key"), F.col("brand_name").alias("proposed_brand"),
        F.col("sub_brand_name").alias("proposed_sub_brand"),
        normalised_spelling(F.col("alias_key")).alias("_a_norm"))
    dict_side = dict_side.filter("_a_norm != ''").withColumn("_a_grams", _trigrams(F.col("_a_norm")))
    dict_grams = dict_side.select("alias_key", "_a_norm", "_a_grams",
                                  F.explode("_a_grams").alias("_gram"))
    keys = unmapped.select("brand_key", normalised_spelling(F.col("brand_key")).alias("_k_norm"))
    keys = keys.filter("_k_norm != ''").withColumn("_k_grams", _trigrams(F.col("_k_norm")))
    key_grams = keys.select("brand_key", "_k_norm", "_k_grams", F.explode("_k_grams").alias("_gram"))

    shared = key_grams.join(broadcast_if_small(dict_grams), "_gram").groupBy(
        "brand_key", "_k_norm", "_k_grams", "alias_key", "_a_norm", "_a_grams").agg(
        F.count(F.lit(1)).alias("_shared"))
    scored = shared.select(
        "brand_key", "alias_key",
        (F.col("_shared") / (F.size("_k_grams") + F.size("_a_grams") - F.col("_shared"))).alias("similarity"),
        F.levenshtein("_k_norm", "_a_norm").alias("edit_distance"))
    best = scored.groupBy("brand_key").agg(F.max_by(
        F.struct("alias_key", "similarity", "edit_distance"),
        F.struct(F.col("similarity"), -F.col("edit_distance"), F.col("alias_key"))).alias("_b"))
    best = best.select("brand_key", "_b.*").filter(F.col("similarity") >= min_similarity)
    proposals = best.join(broadcast_if_small(dict_side.select("alias_key", "proposed_brand", "proposed_sub_brand")),
                          "alias_key")
    return unmapped.join(proposals, "brand_key", "left").select(
        "brand_key", "n_rows", "n_listings", "alias_key", "proposed_brand", "proposed_sub_brand",
        "similarity", "edit_distance")


def same_product_price_spread(listings: DataFrame, price: str = "price", min_size: int = 2) -> DataFrame:
    """Per same-product group: listings, retailers, price range and the cheapest offer.

    Groups as in :func:`same_product_groups`, in one grouped aggregate (no
    join back).  ``spread_pct`` = 100 * (max - min) / min over priced
    listings, NULL when fewer than one is priced or the minimum is 0; the
    cheapest offer is the lowest price, ties to the smaller listing_id.
    """
    keyed = (listings.filter(F.col("brand_name").isNotNull() & F.col("product_name").isNotNull())
                     .withColumn("_key", product_key(F.col("product_name"), F.col("brand_name"))))
    priced = F.col(price).isNotNull()
    cheapest = F.min_by(F.struct("retailer", "listing_id"),
                        F.when(priced, F.struct(F.col(price), F.col("listing_id"))))
    groups = keyed.groupBy("brand_name", "color_group", "_key").agg(
        F.min("listing_id").alias("group_id"),
        F.countDistinct("listing_id").alias("n_listings"),
        F.countDistinct("retailer").alias("n_retailers"),
        F.count(price).alias("n_priced"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        cheapest.alias("_cheapest"))
    spread = F.when(F.col("min_price") > 0,
                    F.lit(100.0) * (F.col("max_price") - F.col("min_price")) / F.col("min_price"))
    return groups.filter(F.col("n_listings") >= min_size).select(
        "group_id", "brand_name", "color_group", "n_listings", "n_retailers", "n_priced", "min_price",
        "max_price", spread.alias("spread_pct"),
        F.when(F.col("n_priced") > 0, F.col("_cheapest.retailer")).alias("cheapest_retailer"),
        F.when(F.col("n_priced") > 0, F.col("_cheapest.listing_id")).alias("cheapest_listing_id"))
