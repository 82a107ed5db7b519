"""Classification of listings: brands, categories, subcategories, colours and measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import presets
from shelfspark.functions.numbers import null_above, plain_number
from shelfspark.functions.text import ascii_lower, color_family, first_match, match_any_word, trim_spaces
from shelfspark.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def brand_key(col) -> "F.Column":
    """Lookup key of a brand spelling: outer U+0020 spaces removed, lower-cased."""
    return F.lower(trim_spaces(col))


def with_canonical_brand(df: DataFrame, aliases: DataFrame, brand: str = "brand_name",
                         max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Replace ``brand`` with its canonical brand and add ``sub_brand_name``.

    The key (see :func:`brand_key`) is looked up exactly in ``aliases``
    (``alias_key``, ``brand_name``, ``sub_brand_name``).  A miss keeps the key
    itself with an empty sub-brand; a NULL brand gives NULL and ''.  The
    dictionary is broadcast when its size allows, so the listings are never
    shuffled for the lookup.
    """
    lookup = aliases.select(F.col("alias_key").alias("_alias_key"),
                            F.col("brand_name").alias("_alias_brand"),
                            F.col("sub_brand_name").alias("_alias_sub"))
    keyed = df.withColumn("_brand_key", brand_key(F.col(brand)))
    joined = keyed.join(broadcast_if_small(lookup, max_broadcast_rows),
                        F.col("_brand_key") == F.col("_alias_key"), "left")
    hit = F.col("_alias_key").isNotNull()
    return (joined.withColumns({
                brand: F.when(hit, F.col("_alias_brand")).otherwise(F.col("_brand_key")),
                "sub_brand_name": F.when(hit, F.col("_alias_sub")).otherwise(F.lit("")),
            })
            .drop("_brand_key", "_alias_key", "_alias_brand", "_alias_sub"))


def unmapped_brands(df: DataFrame, aliases: DataFrame, brand: str = "brand_name",
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Brand keys that miss the alias dictionary, with row, listing and retailer counts."""
    keys = aliases.select(F.col("alias_key").alias("brand_key"))
    rows = (df.filter(F.col(brand).isNotNull())
              .select(brand_key(F.col(brand)).alias("brand_key"), "listing_id", "retailer"))
    missing = rows.join(broadcast_if_small(keys, max_broadcast_rows), "brand_key", "left_anti")
    return missing.groupBy("brand_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("listing_id").alias("n_listings"),
        F.countDistinct("retailer").alias("n_retailers"),
    )


def category_expr(name, existing=None,
                  rules: Sequence[tuple[str, Sequence[str]]] = presets.CATEGORY_RULES,
                  fallback: str = presets.CATEGORY_FALLBACK, lowered_name=None):
    """Column: existing category if not NULL, else first name rule, else ``fallback`` for non-NULL names."""
    low = None if lowered_name is None else [lowered_name]
    ruled = first_match([(match_any_word([name], terms, low), label) for label, terms in rules])
    from_name = F.when(name.isNotNull(), F.coalesce(ruled, F.lit(fallback)))
    return from_name if existing is None else F.coalesce(existing, from_name)


def subcategory_expr(name, description, existing=None,
                     rules: Sequence[tuple[str, Sequence[str]]] = presets.SUBCATEGORY_RULES, lowered=None):
    """Column: existing subcategory if not NULL, else first rule matching name or description."""
    ruled = first_match([(match_any_word([name, description], terms, lowered), label) for label, terms in rules])
    return ruled if existing is None else F.coalesce(existing, ruled)


def _optional(df: DataFrame, name: str):
    """The column ``name`` matched ignoring case, or None when absent."""
    for c in df.columns:
        if c.lower() == name.lower():
            return F.col(f"`{c}`")
    return None


def with_category(df: DataFrame, name: str = "product_name", out: str = "category",
                  rules=presets.CATEGORY_RULES, fallback: str = presets.CATEGORY_FALLBACK) -> DataFrame:
    """Set ``category``: a supplied non-NULL value is kept, else the product-name rules decide."""
    with_low = df.withColumn("_low_name", ascii_lower(F.col(name)))
    expr = category_expr(F.col(name), _optional(df, out), rules, fallback, F.col("_low_name"))
    return with_low.withColumn(out, expr.cast("string")).drop("_low_name")


def with_subcategory(df: DataFrame, name: str = "product_name", description: str = "description",
                     out: str = "subcategory", rules=presets.SUBCATEGORY_RULES) -> DataFrame:
    """Set ``subcategory``: a supplied non-NULL value is kept, else name/description rules decide.

    Rule order beats column order; no match gives NULL.
    """
    # Case-folded once per row, for the substring tests that guard the regexes.
    with_low = df.withColumns({"_low_name": ascii_lower(F.col(name)), "_low_desc": ascii_lower(F.col(description))})
    expr = subcategory_expr(F.col(name), F.col(description), _optional(df, out), rules,
                            [F.col("_low_name"), F.col("_low_desc")])
    return with_low.withColumn(out, expr.cast("string")).drop("_low_name", "_low_desc")


def with_color_group(df: DataFrame, color: str = "color", out: str = "color_group",
                     families=presets.COLOR_FAMILIES, fallback: str = presets.COLOR_FALLBACK) -> DataFrame:
    """Add the colour family: first family with a shade inside the lower-cased colour."""
    return df.withColumn(out, color_family(F.col(color), families, fallback))


def with_review_count(df: DataFrame, col: str = "review_count",
                      limit: int = presets.MAX_REVIEW_COUNT) -> DataFrame:
    """Replace review counts above ``limit`` with NULL and make the column a double."""
    return df.withColumn(col, null_above(F.col(col), limit))


def with_sales_amount(df: DataFrame, price: str = "mrp", out: str = "sales_amount") -> DataFrame:
    """Add the list price as a double when it is a plain number, else NULL."""
    return df.withColumn(out, plain_number(F.col(price)))
