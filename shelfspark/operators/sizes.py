"""Size-list operators: split, explode, clean, parse, group, filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfspark import presets
from shelfspark.functions import sizes as S

# What the star and the enriched table take from an offered size.
ENTRY_COLUMNS = ("size_pos", "size", "size_number", "size_letter", "size_group", "is_available")


def _as_token_array(df: DataFrame, name: str):
    """Split a text size list; an array column passes through unchanged."""
    if isinstance(df.schema[name].dataType, ArrayType):
        return F.col(name)
    return S.split_size_list(F.col(name))


def with_size_lists(df: DataFrame, offered: str = "total_sizes", available: str = "available_size",
                    offered_out: str = "offered_sizes", available_out: str = "available_sizes",
                    clean_available: bool = False) -> DataFrame:
    """Add the offered and available size lists as arrays of raw tokens.

    With ``clean_available`` the available tokens are cleaned like offered
    sizes and empty ones dropped, so availability flags and counts compare
    like with like ('34B (S)' offered and available then counts as in stock).
    """
    available_tokens = _as_token_array(df, available)
    if clean_available:
        available_tokens = F.filter(F.transform(available_tokens, S.clean_size_token), lambda t: t != "")
    return df.withColumns({offered_out: _as_token_array(df, offered), available_out: available_tokens})


def explode_sizes(df: DataFrame, tokens: str = "offered_sizes") -> DataFrame:
    """One row per offered token with its 0-based ``size_pos`` and the token as ``raw_token``.

    A NULL list gives no rows; repeated tokens give separate rows.  The
    explode is narrow: no shuffle, each task expands its own listings.
    """
    others = [F.col(f"`{c}`") for c in df.columns]
    return df.select(*others, F.posexplode(tokens).alias("size_pos", "raw_token"))


def with_clean_size(df: DataFrame, token: str = "raw_token", out: str = "size") -> DataFrame:
    """Add the cleaned token (letters and digits only, case kept)."""
    return df.withColumn(out, S.clean_size_token(F.col(token)))


def with_size_parts(df: DataFrame, size: str = "size") -> DataFrame:
    """Add ``size_number`` (first digit run, int) and ``size_letter`` (trailing letters)."""
    return df.withColumns({"size_number": S.size_number(F.col(size)),
                           "size_letter": S.size_letter(F.col(size))})


def with_size_group(df: DataFrame, size: str = "size", number: str = "size_number",
                    number_ranges=presets.SIZE_NUMBER_RANGES,
                    token_patterns=presets.SIZE_TOKEN_PATTERNS,
                    exact_tokens=presets.SIZE_EXACT_TOKENS) -> DataFrame:
    """Add ``size_group`` from the ordered size rules, ``Unknown`` when none match."""
    return df.withColumn("size_group", S.size_group(F.col(size), F.col(number), number_ranges,
                                                    token_patterns, exact_tokens))


def filter_sizes(df: DataFrame, size: str = "size", group: str = "size_group",
                 non_band_patterns: Sequence[str] = presets.NON_BAND_PATTERNS) -> DataFrame:
    """Keep band-style tokens with a known size group.

    Drops letter-only tokens and tokens of only the digits 6-9, then tokens
    whose group is ``Unknown``, for every product category.
    """
    keep = ~S.is_non_band(F.col(size), non_band_patterns) & (F.col(group) != presets.UNKNOWN_SIZE_GROUP)
    return df.filter(keep)


def exclude_category_sizes(df: DataFrame, size: str = "size", category: str = "category",
                           sizes: Sequence[str] = presets.BRA_EXCLUDED_SIZES,
                           categories: Sequence[str] = presets.BRA_CATEGORIES) -> DataFrame:
    """Drop rows whose size is excluded for their category (bras and bralettes).

    Comparison is case-sensitive.  With a NULL category and an excluded size
    the test is unknown and the row is dropped, as SQL three-valued logic says.
    """
    return df.filter(~is_excluded(F.col(size), F.col(category), sizes, categories))


def is_excluded(size, category, sizes: Sequence[str] = presets.BRA_EXCLUDED_SIZES,
                categories: Sequence[str] = presets.BRA_CATEGORIES):
    """Column: whether ``size`` is excluded for ``category``; unknown for an excluded size without a category."""
    return size.isin(list(sizes)) & category.isin(list(categories))


def kept_size_entries(offered: str = "offered_sizes", available: str = "available_sizes", category: str = "category"):
    """Column: the entries of :func:`size_entries` that pass the size filter and the exclusions of their category."""
    kept = F.filter(size_entries(offered, available), lambda e: (
        ~e["_non_band"] & (e["size_group"] != presets.UNKNOWN_SIZE_GROUP) & ~is_excluded(e["size"], F.col(category))))
    return F.transform(kept, lambda e: F.struct(*[e[name].alias(name) for name in ENTRY_COLUMNS]))


def non_band_fate(size: str = "size", group: str = "size_group"):
    """Column: ``non_band``, ``unknown`` or ``kept`` -- what the size filter does with a token."""
    return (F.when(S.is_non_band(F.col(size)), F.lit("non_band"))
            .when(F.col(group) == presets.UNKNOWN_SIZE_GROUP, F.lit("unknown"))
            .otherwise(F.lit("kept")))


def size_token_vocabulary(tokens: DataFrame, size: str = "size") -> DataFrame:
    """Every cleaned size value with its row count, size group and fate.

    Groups by the token first (map-side partial counts, so a very common
    token never reaches the shuffle more than once per task) and classifies
    each distinct value afterwards.
    """
    counted = tokens.groupBy(F.col(size).alias("size")).agg(F.count(F.lit(1)).alias("n_rows"))
    grouped = with_size_group(with_size_parts(counted))
    return grouped.select("size", "n_rows", "size_group", non_band_fate().alias("fate"))


def available_not_offered(df: DataFrame, offered: str = "offered_sizes",
                          available: str = "available_sizes",
                          keep: Sequence[str] = ("request_id", "listing_id", "retailer")) -> DataFrame:
    """Available tokens that equal no offered token of the same row (case-sensitive, uncleaned).

    One row per such token with its 0-based ``avail_pos``.  A NULL offered
    list counts every available token.  The membership test runs inside each
    row with ``array_contains``: no join, no shuffle.
    """
    base = df.select(*[F.col(c) for c in keep], F.col(offered).alias("_offered"),
                     F.posexplode(available).alias("avail_pos", "token"))
    missing = F.coalesce(~F.array_contains(F.col("_offered"), F.col("token")), F.lit(True))
    return base.filter(missing).select(keep[0], "avail_pos", "token", *keep[1:])


def size_entries(offered: str = "offered_sizes", available: str = "available_sizes"):
    """Column: per offered token, a struct of position, raw token, cleaned size, parts, group and flags.

    Each step is its own ``transform`` over the array, so every expression
    is evaluated once per token.  Exploding this array (``inline``) after
    the fact means a later filter on size columns cannot be pushed below
    the explode and re-evaluate the cleaning regexes for each predicate.
    """
    cleaned = F.transform(F.col(offered), lambda x, i: F.struct(
        i.alias("size_pos"), x.alias("raw_token"), S.clean_size_token(x).alias("size")))
    parsed = F.transform(cleaned, lambda e: F.struct(
        e["size_pos"].alias("size_pos"), e["raw_token"].alias("raw_token"), e["size"].alias("size"),
        S.size_number(e["size"]).alias("size_number"), S.size_letter(e["size"]).alias("size_letter")))
    return F.transform(parsed, lambda e: F.struct(
        e["size_pos"].alias("size_pos"), e["raw_token"].alias("raw_token"), e["size"].alias("size"),
        e["size_number"].alias("size_number"), e["size_letter"].alias("size_letter"),
        S.size_group(e["size"], e["size_number"]).alias("size_group"),
        F.when(F.array_contains(F.col(available), e["size"]), F.lit(1)).otherwise(F.lit(0)).alias("is_available"),
        S.is_non_band(e["size"]).alias("_non_band")))


def explode_size_entries(df: DataFrame, offered: str = "offered_sizes",
                         available: str = "available_sizes", band_only: bool = False) -> DataFrame:
    """One row per offered token with size_pos, raw_token, size, size_number, size_letter,
    size_group, is_available and the non-band flag ``_non_band``.

    With ``band_only`` the size filter (see :func:`keep_band_sizes`) runs
    on the array before the explode, so dropped tokens never become rows.
    """
    others = [F.col(f"`{c}`") for c in df.columns]
    entries = size_entries(offered, available)
    if band_only:
        entries = F.filter(entries, lambda e: ~e["_non_band"] & (e["size_group"] != presets.UNKNOWN_SIZE_GROUP))
    return df.select(*others, F.inline(entries))


def keep_band_sizes(df: DataFrame) -> DataFrame:
    """The size filter on exploded entries: drop non-band tokens, then unknown groups."""
    return df.filter(~F.col("_non_band") & (F.col("size_group") != presets.UNKNOWN_SIZE_GROUP)).drop("_non_band")


def size_run_gaps(df: DataFrame, entries: str = "_entries", low: int = 28, high: int = 56) -> DataFrame:
    """Per listing row and cup, the even bands missing inside the cup's own offered range.

    Uses the band sizes (``entries`` from :func:`size_entries`), of a known size
    group or not, with a letter suffix (the cup) and an even band number in [low, high].  For
    each cup, the even bands strictly between its smallest and largest
    offered band that are not offered are ``missing_bands``.  All work is
    array functions inside the row: no explode before the result, no shuffle.
    """
    def is_band(e):
        number = e["size_number"]
        return (~e["_non_band"] & (e["size_letter"] != "")
                & number.between(low, high) & (F.pmod(number, F.lit(2)) == 0))

    bands = F.filter(F.col(entries), is_band)
    cups = F.array_sort(F.array_distinct(F.transform(bands, lambda e: e["size_letter"])))
    per_cup = F.transform(cups, lambda cup: F.struct(
        cup.alias("cup"),
        F.array_sort(F.array_distinct(F.transform(F.filter(bands, lambda e: e["size_letter"] == cup),
                                                  lambda e: e["size_number"]))).alias("bands")))
    with_gaps = F.transform(per_cup, lambda c: F.struct(
        c["cup"].alias("cup"), F.array_min(c["bands"]).alias("min_band"), F.array_max(c["bands"]).alias("max_band"),
        F.array_except(F.sequence(F.array_min(c["bands"]), F.array_max(c["bands"]), F.lit(2)),
                       c["bands"]).alias("missing_bands")))
    gaps = F.filter(with_gaps, lambda c: F.size(c["missing_bands"]) > 0)
    keep = [F.col(c) for c in df.columns if c != entries]
    return df.select(*keep, F.inline(gaps))
