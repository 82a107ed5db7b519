"""Size cleaning, parsing and grouping agree with a plain-Python statement of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfspark import presets
from shelfspark.operators import sizes as Z

ALPHABET = "0123456789ABCDHXLSMabdhxlsm ()/-'\t.,+Plusapparel"


def clean(token: str) -> str:
    no_space = re.sub(r"\s+", "", token)
    no_groups = re.sub(r"\(.*?\)", "", no_space)
    return re.sub(r"[^a-zA-Z0-9]", "", no_groups)


def number(size: str):
    m = re.search(r"([0-9]+)", size)
    if not m:
        return None
    value = int(m.group(1))
    return value if value <= 2**31 - 1 else None


def letter(size: str) -> str:
    m = re.search(r"([a-zA-Z]+)$", size)
    return m.group(1) if m else ""


def group(size: str, n) -> str:
    for low, high, label in presets.SIZE_NUMBER_RANGES:
        if n is not None and low <= n <= high:
            return label
    for pattern, label in presets.SIZE_TOKEN_PATTERNS:
        if re.fullmatch(pattern, size, flags=re.IGNORECASE | re.ASCII):
            return label
    for token, label in presets.SIZE_EXACT_TOKENS:
        if size == token:
            return label
    return presets.UNKNOWN_SIZE_GROUP


def non_band(size: str) -> bool:
    return any(re.search(p, size) for p in presets.NON_BAND_PATTERNS)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=50, max_size=200))
def test_size_expressions_match_python(spark, tokens):
    df = spark.createDataFrame([("r", tokens, tokens[:5])],
                               "request_id string, offered_sizes array<string>, available_sizes array<string>")
    rows = sorted(Z.explode_size_entries(df).collect(), key=lambda r: r.size_pos)
    assert [r.raw_token for r in rows] == tokens
    for r in rows:
        size = clean(r.raw_token)
        n = number(size)
        assert (r.size, r.size_number, r.size_letter) == (size, n, letter(size)), r.raw_token
        assert r.size_group == group(size, n), r.raw_token
        assert r._non_band == non_band(size), r.raw_token
        assert r.is_available == int(size in tokens[:5]), r.raw_token
