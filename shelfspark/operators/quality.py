"""Data-quality operators on raw listing rows: NULL profile, deduplication, validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import presets
from shelfspark.functions.numbers import PLAIN_NUMBER_PATTERN


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise one error naming every required column that ``df`` lacks (names ignore case)."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")


def null_profile(df: DataFrame, row_count: str | None = None) -> DataFrame:
    """One row with the NULL count of every top-level column, under the same name.

    Empty strings, empty arrays and NaN are not NULL.  One global aggregate:
    each task counts its rows and only the partial counts are shuffled.
    Empty input gives one row of zeros.  ``row_count`` names an extra column
    holding the number of rows, computed in the same scan.
    """
    counts = [F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(c) for c in df.columns]
    if row_count is not None:
        counts.append(F.count(F.lit(1)).cast("long").alias(row_count))
    return df.agg(*counts)


def dedup_rows(df: DataFrame, key: str | Sequence[str] | None = None) -> DataFrame:
    """Remove rows that are equal in every column; NULLs compare equal.

    ``key`` names columns that identify a whole row of the source table (for
    listings, ``request_id``: rows with equal request ids are copies).  With
    a key, ``df`` may be a column subset of the source that includes the
    key: its distinct rows are then exactly the projections of the source's
    distinct rows, so callers prune columns before the shuffle.  The
    distinct is a hash aggregate that combines copies map-side, so a row
    delivered millions of times costs one shuffled record per task.
    """
    if key is not None:
        keys = [key] if isinstance(key, str) else list(key)
        missing = [k for k in keys if k not in df.columns]
        if missing:
            raise ValueError(f"deduplication key columns {missing} are not in the DataFrame")
        if df.isStreaming:
            # A stream keeps every key it has seen as state, for as long as copies may arrive:
            # keying on the id alone keeps that state to the ids instead of whole rows.
            return df.dropDuplicates(keys)
    return df.dropDuplicates()


def dedup_audit(df: DataFrame, key: str | Sequence[str] | None = None) -> DataFrame:
    """Row counts before and after deduplication, from one scan: n_before, n_after, n_removed."""
    cols = list(df.columns) if key is None else ([key] if isinstance(key, str) else list(key))
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    totals = per_row.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("n_before"),
        F.count(F.lit(1)).cast("long").alias("n_after"),
    )
    return totals.select("n_before", "n_after", (F.col("n_before") - F.col("n_after")).alias("n_removed"))


def validation_reasons(df: DataFrame, max_review_count: int = presets.MAX_REVIEW_COUNT) -> DataFrame:
    """Add ``reasons``: the sorted names of the required-field checks a listing row fails.

    Checks: ``null_brand``, ``null_sizes`` (NULL or empty offered sizes),
    ``bad_price`` (price not a plain number after trimming spaces),
    ``review_outlier`` (above ``max_review_count`` or negative), ``null_retailer``.
    """
    price = F.trim(F.col("mrp").cast("string"))
    checks = [
        ("bad_price", F.col("mrp").isNull() | ~price.rlike(PLAIN_NUMBER_PATTERN)),
        ("null_brand", F.col("brand_name").isNull()),
        ("null_retailer", F.col("retailer").isNull()),
        ("null_sizes", F.col("total_sizes").isNull() | (F.col("total_sizes") == "")),
        ("review_outlier", F.coalesce((F.col("review_count") > max_review_count)
                                      | (F.col("review_count") < 0), F.lit(False))),
    ]
    # The check names are listed alphabetically, so the filtered array is sorted.
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("reasons", failed)


def store_validated(df: DataFrame, out_dir: str, max_review_count: int = presets.MAX_REVIEW_COUNT) -> None:
    """Check every row once and write accepted and quarantined rows apart.

    One write partitioned by ``outcome``: ``outcome=accepted`` holds rows
    passing every check, ``outcome=quarantined`` the failing rows with their
    ``reasons``.
    """
    checked = validation_reasons(df, max_review_count)
    outcome = F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("quarantined"))
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(out_dir)
