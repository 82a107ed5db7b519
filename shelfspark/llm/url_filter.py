"""Allowing and blocking urls by rules and, where none fits, by gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled urls that the trees are trained on, at most; chosen by a hash of the url.
TRAINING_URLS = 20_000
TREES = 20
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: between ``://`` and ``/``, ``?`` or ``#``, and from there to ``?`` or ``#``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), CAPITALS, CAPITALS.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the ``rules`` that fits, as a struct of ``rule`` and ``verdict``; else NULL.

    A rule is (verdict, host and path).  It fits its host and all subdomains,
    if the url's path starts with the rule's.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{start}"))
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _entropy(text: Column) -> Column:
    """Bits per character of the text's own character frequencies."""
    n = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / n
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: F.when(share(c) > 0, total - share(c) * F.log2(share(c))).otherwise(total))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a url is written."""
    n = F.greatest(F.length(url), F.lit(1))
    return {
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "depth": F.regexp_count(path, F.lit("/[^/]")), "host_parts": F.regexp_count(host, F.lit(r"[^.]+")),
        "hyphens": F.regexp_count(host, F.lit("-")), "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / n,
        "host_digits": F.regexp_count(host, F.lit("[0-9]")), "host_entropy": _entropy(host),
        "parameters": F.regexp_count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit("[^&]+")),
        "has_fragment": F.contains(url, F.lit("#")).cast("int"), "is_https": F.startswith(url, F.lit("https:")).cast("int"),
    }


def _described(urls: DataFrame) -> DataFrame:
    """Adds host, path, suffix (the host's last two parts) and the lexical features to ``url``."""
    host, path = url_parts(F.col("url"))
    parts = urls.withColumns({"host": host, "path": path})
    text = F.coalesce("url", F.lit(""))
    return parts.withColumns({"suffix": F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0),
                              **lexical_features(text, F.col("host"), F.col("path"))})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame,
               most: int = TRAINING_URLS) -> DataFrame:
    """Allow or block every url: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_score``.

    ``pages`` has ``page_id`` and ``url``.  The longest fitting rule decides (see
    ``matching_rule``); where none fits, trees do, which know only how urls are
    written: lengths, depth, digits, entropy, parameters, and for the host's
    suffix how frequent it is among all pages and how often labelled urls with
    it are blocked.  They are trained on at most ``most`` of the ``labelled``
    urls (``url``, ``label``: 1 for block).

    A NULL url, or one without ``://``, has an empty host and path, and is judged
    like any other.  Repeated rows give a row each.  If the labels are all alike
    or missing, that label or ``allow`` is the trees' verdict.
    """
    labels = labelled.filter("label in (0, 1)").select("url", F.col("label").cast("double").alias("label"))
    known = _described(labels)
    overall = labels.agg(F.avg("label")).first()[0]
    described = _described(pages.select("page_id", "url"))
    frequency = described.groupBy("suffix").agg(F.log1p(F.count(F.lit(1))).alias("suffix_pages"))
    # Ten urls of average kind are added to each suffix, so that a few labels do not decide.
    blocked = known.groupBy("suffix").agg(
        ((F.sum("label") + 10 * F.lit(float(overall or 0))) / (F.count(F.lit(1)) + 10)).alias("suffix_blocked"))
    suffixes = frequency.join(blocked, "suffix", "left")
    numbers = [*lexical_features(F.col("url"), F.col("host"), F.col("path")), "suffix_pages", "suffix_blocked"]

    def assembled(urls: DataFrame) -> DataFrame:
        with_suffix = urls.join(suffixes, "suffix", "left").fillna({"suffix_pages": 0.0, "suffix_blocked": float(overall or 0)})
        return VectorAssembler(inputCols=numbers, outputCol="features").transform(with_suffix)

    rows = assembled(described)
    if overall in (None, 0.0, 1.0):
        rows = rows.withColumn("block_score", F.lit(float(overall or 0)))
    else:
        chosen = known.orderBy(F.xxhash64("url"), "url").limit(most)
        trees = GBTClassifier(maxIter=TREES, maxDepth=4, seed=1, labelCol="label").fit(assembled(chosen))
        rows = trees.transform(rows).withColumn("block_score", vector_to_array("probability")[1])
    decided = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return rows.withColumn("decided", decided).select(
        "page_id", "host", "path", "decided.rule", F.coalesce("decided.verdict", learned).alias("verdict"), "block_score")
