"""Star schema of listing sizes: one fact and three dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.enrich import numbered_size_level, numbered_sizes
from shelfspark.operators.keys import attach_key, dense_keys, number_entities

# Table columns, in output order.
DIM_PRODUCT_COLUMNS = ("brand_name", "sub_brand_name", "color", "product_name", "category",
                       "subcategory", "product_id", "is_available")
DIM_RETAILER_COLUMNS = ("retailer", "retailer_id")
DIM_SIZE_COLUMNS = ("size", "size_number", "size_letter", "is_available", "size_id", "size_group")
FACT_COLUMNS = ("sales_id", "product_id", "retailer_id", "size_id", "rating", "review_count",
                "is_available", "sales_amount", "total_offered_items", "available_items",
                "availability_percentage", "status", "Warning_Sanction")

PRODUCT_ENTITY = ("brand_name", "sub_brand_name", "color", "product_name", "category", "subcategory",
                  "is_available")
RETAILER_ENTITY = ("retailer",)
SIZE_ENTITY = ("size", "size_number", "size_letter", "is_available", "size_group")

ROW_IDENTITY = ("request_id", "size_pos")

KEY_COLUMNS = ("sales_id", "product_id", "retailer_id", "size_id")


def row_grain_keys(enriched: DataFrame, identity=ROW_IDENTITY) -> DataFrame:
    """Row grain: one key per enriched row, and all four keys equal on a row.

    Rows that have a ``row_key`` already keep it.
    """
    keyed = enriched if "row_key" in enriched.columns else dense_keys(enriched, identity, "row_key")
    return keyed.withColumns({k: F.col("row_key") for k in KEY_COLUMNS})


def entity_grain_keys(enriched: DataFrame, identity=ROW_IDENTITY,
                      store: Callable[[DataFrame, str], DataFrame] | None = None,
                      ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Entity grain: each dimension numbers its distinct tuples; facts are numbered per row.

    Each dimension is numbered straight from ``enriched`` and, when
    ``store`` is given, stored before the keys are attached, so attaching
    reads three small stored tables instead of recomputing their plans.
    Returns the keyed rows and the three dimension tables.
    """
    entities = (("dim_product", PRODUCT_ENTITY, "product_id", DIM_PRODUCT_COLUMNS),
                ("dim_retailer", RETAILER_ENTITY, "retailer_id", DIM_RETAILER_COLUMNS),
                ("dim_size", SIZE_ENTITY, "size_id", DIM_SIZE_COLUMNS))
    keyed = dense_keys(enriched, identity, "sales_id")
    dims = {}
    for name, cols, key, out_cols in entities:
        dim = number_entities(enriched, cols, key).select(*out_cols)
        if store is not None:
            dim = store(dim, name)
        dims[name] = dim
        keyed = attach_key(keyed, dim, cols, key)
    return keyed, dims


def listing_entity_keys(listing_rows: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Entity grain from stored ``with_kept_sizes`` rows: the rows of :func:`entity_grain_keys`, its dimensions stored.

    Products and retailers are attached to the listing rows, before these
    become size rows: a product's key depends on the size only by whether it is
    available, so a listing row takes both keys.  Only the sizes themselves,
    of which there are few, are looked up for every size row.
    """
    sized = listing_rows.filter(F.size("_sizes") > 0)
    own = [c for c in PRODUCT_ENTITY if c != "is_available"]
    stock = F.array_distinct(F.transform("_sizes", lambda e: e["is_available"]))
    found = (("dim_product", sized.select(*own, F.explode(stock).alias("is_available")), PRODUCT_ENTITY, "product_id", DIM_PRODUCT_COLUMNS),
             ("dim_retailer", sized, RETAILER_ENTITY, "retailer_id", DIM_RETAILER_COLUMNS),
             ("dim_size", sized.select(F.inline("_sizes")), SIZE_ENTITY, "size_id", DIM_SIZE_COLUMNS))
    product, retailer, size = (store(number_entities(rows, entity, key).select(*columns), name)
                               for name, rows, entity, key, columns in found)
    keys = F.map_from_entries(F.collect_list(F.struct("is_available", "product_id")))
    keyed = attach_key(numbered_sizes(listing_rows), product.groupBy(*own).agg(keys.alias("_products")), own, "_products")
    keyed = attach_key(keyed, retailer, RETAILER_ENTITY, "retailer_id")
    rows = numbered_size_level(keyed, "sales_id", ("_products", "retailer_id"))
    rows = rows.withColumn("product_id", F.col("_products")[F.col("is_available")]).drop("_products")
    return attach_key(rows, size, SIZE_ENTITY, "size_id")


def fact_table(keyed: DataFrame) -> DataFrame:
    """Fact rows: keys and measures; ``sales_amount`` is the list price, not a sale."""
    return keyed.select(
        *[F.col(k).cast("long") for k in KEY_COLUMNS],
        F.col("rating").cast("double"), F.col("review_count").cast("double"),
        F.col("is_available").cast("int"), F.col("sales_amount").cast("double"),
        F.col("total_offered_items").cast("int"), F.col("available_items").cast("int"),
        F.col("availability_percentage").cast("double"), "status", "Warning_Sanction",
    )


def row_grain_tables(keyed: DataFrame) -> dict[str, DataFrame]:
    """The four tables in row grain.

    Every row carries its own key, so a DISTINCT would remove nothing: the
    dimensions are plain projections and need no shuffle.
    """
    return {
        "dim_product": keyed.select(*DIM_PRODUCT_COLUMNS),
        "dim_retailer": keyed.select(*DIM_RETAILER_COLUMNS),
        "dim_size": keyed.select(*DIM_SIZE_COLUMNS),
        "fact_product_sales": fact_table(keyed),
    }
