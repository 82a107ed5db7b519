"""Exact duplicates by splitting texts on successive bytes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_root

# Bytes that the first round compares, and how many times as many each later round does.
FIRST_BYTES = 64
WIDENING = 8
RESULTS = ("keep_id", "group_size", "kept")


def exact_duplicates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Group rows whose ``text_column`` is equal, byte for byte.

    Most-significant-first radix partitioning: rows start in one group for each
    text length, and every round splits the groups by their texts' next bytes.
    A row alone in its group is done; the others go on until their texts end.
    The first round settles nearly all rows, and as the ranges widen, a text of
    a million bytes takes six rounds.  Equal texts are thus found by their bytes
    alone, with no digest.  Each round counts its groups with a partial
    aggregate, so a text with many copies reaches the shuffle once per task, and
    joins the counts to the rows, where Spark can split a hot group among tasks.

    Returns every row without ``text_column`` but with all other columns (those
    named like a result are replaced), and
    ``keep_id`` (the smallest ``doc_id`` of its group), ``group_size`` (rows)
    and ``kept`` (``doc_id`` is ``keep_id``).  A NULL text is empty, and all
    empty texts are equal.  Rows that repeat a ``doc_id`` with its text are kept
    or dropped together.  A NULL ``doc_id`` is never a group's smallest, unless
    no row of the group has one: then all its rows are kept.
    """
    checkpoint_root(docs.sparkSession)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in {text_column, *RESULTS}]
    rest = docs.select(F.struct(*others).alias("row"), F.col("doc_id").alias("id"),
                       F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("body"))
    rest = rest.withColumn("part", F.octet_length("body").cast("long"))
    done, end, longest = [], 0, 1
    while not done or end < longest:
        start, end = end, max(FIRST_BYTES, end * WIDENING)
        split = rest.withColumn("next_bytes", F.substring("body", start + 1, end - start))
        shared = (split.groupBy("part", "next_bytes")
                       .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
                            F.max(F.octet_length("body")).alias("length"))
                       .filter("group_size > 1")
                       .withColumn("next_part", F.monotonically_increasing_id()).checkpoint())
        longest = shared.agg(F.max("length")).first()[0] or 0
        goes_on = F.coalesce(F.col("length") > end, F.lit(False))
        found = (split.join(shared, ["part", "next_bytes"], "left")
                      .select("row", "id", F.when(goes_on, F.col("body")).alias("body"),
                              F.col("next_part").alias("part"),
                              F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
                               .alias("keep_id"),
                              F.coalesce("group_size", F.lit(1)).alias("group_size")).checkpoint())
        done.append(found.filter("body is null").select("row", "id", "keep_id", "group_size"))
        rest = found.filter("body is not null").select("row", "id", "body", "part")
    result = reduce(DataFrame.unionAll, done)
    return result.select("row.*", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
