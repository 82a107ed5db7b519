"""Stock-availability scoring of listing fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import presets
from shelfspark.functions import sizes as S
from shelfspark.functions.numbers import half_up_hundredths


def with_list_counts(df: DataFrame, offered: str = "offered_sizes",
                     available: str = "available_sizes") -> DataFrame:
    """Add ``total_offered_items`` and ``available_items``: lengths of the raw lists.

    Empty and repeated tokens count; a NULL list counts 0 whatever the ANSI mode.
    """
    return df.withColumns({
        "total_offered_items": F.coalesce(F.array_size(offered), F.lit(0)).cast("int"),
        "available_items": F.coalesce(F.array_size(available), F.lit(0)).cast("int"),
    })


def _status_from_hundredths(hundredths, sanction_below: float, warning_below: float):
    sanction = round(sanction_below * 100)
    warning = round(warning_below * 100)
    return (F.when(hundredths < sanction, F.lit("Sanction"))
            .when(hundredths < warning, F.lit("Warning"))
            .when(hundredths.isNotNull(), F.lit("OK")))


def with_availability(df: DataFrame, sanction_below: float = presets.SANCTION_BELOW,
                      warning_below: float = presets.WARNING_BELOW) -> DataFrame:
    """Add ``availability_percentage`` (available / offered, half-up to 2 decimals) and ``status``.

    The ratio is a fraction that may exceed 1.  Grading uses the rounded
    value in exact hundredths, so 8/27 (0.30) is a Warning and 50/101 (0.50)
    is OK.  No offered tokens gives NULL for both.
    """
    hundredths = half_up_hundredths(F.col("available_items"), F.col("total_offered_items"))
    return (df.withColumn("_hundredths", hundredths)
              .withColumns({
                  "availability_percentage": (F.col("_hundredths") / F.lit(100.0)).cast("double"),
                  "status": _status_from_hundredths(F.col("_hundredths"), sanction_below, warning_below),
              })
              .drop("_hundredths"))


def with_segment_sanction(df: DataFrame, segment: str = presets.SANCTIONED_SEGMENT) -> DataFrame:
    """Add ``Warning_Sanction``: the listing's Warning or Sanction on rows of ``segment``, else ''."""
    flagged = (F.col("size_group") == segment) & F.col("status").isin("Sanction", "Warning")
    return df.withColumn("Warning_Sanction", F.when(flagged, F.col("status")).otherwise(F.lit("")))


def clean_availability(df: DataFrame, offered: str = "offered_sizes",
                       available: str = "available_sizes") -> DataFrame:
    """Availability with both sides cleaned like offered sizes and empty tokens dropped.

    ``n_offered`` = non-empty cleaned offered tokens; ``n_available`` =
    distinct non-empty cleaned available tokens also among the cleaned
    offered ones; ``ratio`` half-up to 2 decimals, NULL without offered tokens.
    Array functions keep the work inside each row: no explode, no shuffle.
    """
    def cleaned(name):
        return F.filter(F.transform(F.col(name), S.clean_size_token), lambda t: t != "")

    offered_clean = cleaned(offered)
    available_clean = F.array_distinct(cleaned(available))
    matched = F.filter(available_clean, lambda t: F.array_contains(F.col("_offered_clean"), t))
    out = (df.withColumn("_offered_clean", offered_clean)
             .withColumn("n_offered", F.coalesce(F.array_size("_offered_clean"), F.lit(0)).cast("int"))
             .withColumn("n_available", F.coalesce(F.array_size(matched), F.lit(0)).cast("int")))
    hundredths = half_up_hundredths(F.col("n_available"), F.col("n_offered"))
    return out.withColumn("ratio", (hundredths / F.lit(100.0)).cast("double")).drop("_offered_clean")
