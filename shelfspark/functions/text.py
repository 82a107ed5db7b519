"""Ordered rule matching on text columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERM = re.compile(r"^[A-Za-z0-9 '-]+$")


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column) -> Column:
    """Fold ASCII capitals to lower case and leave every other character alone.

    This is exactly the case folding of a case-insensitive Java regex, and,
    unlike ``lower``, it does not depend on the JVM's locale.
    """
    return F.translate(col, _UPPER, _LOWER)


def trim_spaces(col: Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and other blanks stay."""
    return F.trim(col)


def word_pattern(terms: Iterable[str]) -> str:
    """Case-insensitive regex matching any term as a whole word (``\\b`` on both sides)."""
    terms = list(terms)
    for term in terms:
        if not _TERM.match(term):
            raise ValueError(f"rule term {term!r} must hold only letters, digits, spaces, ' or -")
    return r"(?i)\b(" + "|".join(terms) + r")\b"


def match_any_word(cols: Sequence[Column], terms: Iterable[str],
                   lowered: Sequence[Column] | None = None) -> Column:
    """True when any of ``cols`` contains one of ``terms`` as a whole word, ignoring case.

    A NULL column does not block a match in another column.  ``lowered``
    holds the same columns passed through :func:`ascii_lower`: a term can
    only match where the folded text contains it, so a plain substring test
    runs first and the word-boundary regex only where that test passes.
    """
    terms = list(terms)
    pattern = word_pattern(terms)
    hit = None
    for i, col in enumerate(cols):
        one = col.rlike(pattern)
        if lowered is not None:
            present = None
            for term in terms:
                test = lowered[i].contains(term.lower())
                present = test if present is None else (present | test)
            one = present & one
        hit = one if hit is None else (hit | one)
    return hit


def first_match(rules: Sequence[tuple[Column, str]], default: Column | str | None = None) -> Column:
    """Label of the first rule whose predicate is true; ``default`` otherwise.

    Built as one flat CASE WHEN, so later rules are not evaluated once an
    earlier one matched.
    """
    if not rules:
        return F.lit(default) if not isinstance(default, Column) else default
    expr = None
    for predicate, label in rules:
        expr = F.when(predicate, F.lit(label)) if expr is None else expr.when(predicate, F.lit(label))
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def color_family(color: Column, families: Sequence[tuple[str, Sequence[str]]],
                 fallback: str) -> Column:
    """First family having a shade that is a plain substring of the lower-cased colour."""
    lowered = F.lower(color)
    rules = []
    for label, shades in families:
        hit = None
        for shade in shades:
            one = lowered.contains(shade)
            hit = one if hit is None else (hit | one)
        rules.append((hit, label))
    return F.coalesce(first_match(rules), F.lit(fallback))
