"""Size-token expressions: splitting, cleaning, parsing and grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark import presets
from shelfspark.functions.text import first_match

# A comma together with the white space that follows it.
SIZE_LIST_SEPARATOR = r",\s*"


def split_size_list(col: Column) -> Column:
    """Split comma-separated size text into raw tokens.

    Empty and repeated tokens stay, white space before a comma stays, and
    NULL stays NULL: ``'a,'`` gives ``['a', '']`` and ``''`` gives ``['']``.
    """
    return F.split(col, SIZE_LIST_SEPARATOR, -1)


def clean_size_token(col: Column) -> Column:
    """Remove white space, then every shortest ``(...)`` group, then all but ASCII letters and digits.

    Case is kept: ``'32D/DD'`` gives ``'32DDD'`` and ``'34B (S)'`` gives ``'34B'``.
    """
    # Java's \s is exactly these six characters; translate drops them without a regex.
    no_space = F.translate(col, " \t\n\x0b\f\r", "")
    no_groups = F.regexp_replace(no_space, r"\(.*?\)", "")
    return F.regexp_replace(no_groups, r"[^a-zA-Z0-9]", "")


def size_number(size: Column) -> Column:
    """First run of digits as a 32-bit integer; NULL without digits or on overflow."""
    return F.regexp_extract(size, r"(\d+)", 1).try_cast("int")


def size_letter(size: Column) -> Column:
    """Trailing run of ASCII letters; the empty string when there is none."""
    return F.regexp_extract(size, r"([a-zA-Z]+)$", 1)


def is_non_band(size: Column, patterns: Sequence[str] = presets.NON_BAND_PATTERNS) -> Column:
    """True for tokens that are not band sizes (letters only, or only the digits 6-9)."""
    hit = None
    for pattern in patterns:
        one = size.rlike(pattern)
        hit = one if hit is None else (hit | one)
    return F.coalesce(hit, F.lit(False))


def size_group(
    size: Column,
    number: Column,
    number_ranges: Sequence[tuple[int, int, str]] = presets.SIZE_NUMBER_RANGES,
    token_patterns: Sequence[tuple[str, str]] = presets.SIZE_TOKEN_PATTERNS,
    exact_tokens: Sequence[tuple[str, str]] = presets.SIZE_EXACT_TOKENS,
    fallback: str = presets.UNKNOWN_SIZE_GROUP,
) -> Column:
    """Size group of a cleaned token: number ranges, then whole-token patterns, then exact tokens."""
    rules: list[tuple[Column, str]] = []
    for low, high, label in number_ranges:
        rules.append((number.between(low, high), label))
    for pattern, label in token_patterns:
        rules.append((size.rlike(f"(?i)^({pattern})$"), label))
    for token, label in exact_tokens:
        rules.append((size == F.lit(token), label))
    return first_match(rules, fallback)
