"""Column-expression builders.

Everything here returns a ``pyspark.sql.Column`` made of built-in Spark
functions, so the expressions stay inside whole-stage code generation and
never cross into Python at run time.
"""

from shelfspark.functions.numbers import (
    half_up_hundredths,
    half_up_ratio,
    null_above,
    plain_number,
    utc_date,
)
from shelfspark.functions.sizes import (
    clean_size_token,
    is_non_band,
    size_group,
    size_letter,
    size_number,
    split_size_list,
)
from shelfspark.functions.text import (
    ascii_lower,
    color_family,
    first_match,
    match_any_word,
    trim_spaces,
    word_pattern,
)

__all__ = [
    "ascii_lower",
    "clean_size_token",
    "color_family",
    "first_match",
    "half_up_hundredths",
    "half_up_ratio",
    "is_non_band",
    "match_any_word",
    "null_above",
    "plain_number",
    "size_group",
    "size_letter",
    "size_number",
    "split_size_list",
    "trim_spaces",
    "utc_date",
    "word_pattern",
]
