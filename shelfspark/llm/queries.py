"""Corpus jobs over the stored tables, each taking (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import url_filter, warc
from shelfspark.llm.chat import conversation_digests, format_conversations, read_turns
from shelfspark.llm.collocations import collocations
from shelfspark.llm.exact_dedup import exact_duplicates
from shelfspark.llm.licenses import scan_licenses
from shelfspark.llm.mixing import mix_sources
from shelfspark.llm.near_dup import near_duplicates
from shelfspark.llm.packing import pack_documents
from shelfspark.llm.quality_crf import score_quality, train_quality_field
from shelfspark.llm.quality_rules import judge_quality
from shelfspark.llm.text import one_blank, text_or_empty
from shelfspark.llm.token_counts import count_tokens
from shelfspark.session import new_output_dir
from shelfspark.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Ends a document in a packed sequence.
END_ID = 2
LONGEST_CONTEXT = 2048
SOURCE_WEIGHTS = (5, 2, 1)
GOOD_SCORE = 0.7
# The pages have no time of capture; archives give them all this one.
CAPTURE_DATE = "2026-01-01T00:00:00Z"

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/"))
# Host names with one of these words are examples of urls to block.
BLOCKED_WORDS = ("adult", "bets", "casino", "pills", "porn", "xxx")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def formatted_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and digest what was read, to prove the format lossless."""
    return conversation_digests(read_turns(format_conversations(turns, tokenizer_path())))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes that balances the sources."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the longest context."""
    counts = count_tokens(read_table(spark, base_dir, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > LONGEST_CONTEXT)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"), tokenizer_path(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the one that stays of all that differ in white space only."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", one_blank(text_or_empty()).alias("text"))
    return exact_duplicates(docs.withColumn("text_sha256", F.sha2("text", 256))).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def rule_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's measures and what the quality rules make of them."""
    judged = judge_quality(read_table(spark, base_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "quality")


def held_out() -> Column:
    """Whether a document is in the quarter that is kept from training, to test on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_field(spark: SparkSession, base_dir: str):
    """The quality model, trained on labelled documents that are not held out."""
    labels = read_table(spark, base_dir, "labels").filter(~held_out())
    return train_quality_field(read_table(spark, base_dir, "documents"), labels)


def learned_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality as learned from labelled ones."""
    scored = score_quality(read_table(spark, base_dir, "documents"), quality_field(spark, base_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def url_examples(pages: DataFrame) -> DataFrame:
    """Labelled urls (``url``, ``label``): to block if the host has a blocked word, to allow if it is any other.

    What the rules say of paths is left out: it tells nothing of pages that no rule covers.
    """
    host, _ = url_filter.url_parts(F.col("url"))
    named = F.rlike(host, F.lit("|".join(BLOCKED_WORDS)))
    return pages.select("url", F.when(host != "", named.cast("int")).alias("label"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block each page by its url."""
    pages = read_table(spark, base_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_examples(pages))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices found in each document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's class of near-duplicates."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives and return what these say of each page."""
    path = new_output_dir(spark, "web_archive")
    warc.write_archives(read_table(spark, base_dir, "pages"), path, CAPTURE_DATE)
    return warc.captured_pages(warc.read_records(spark, path))


def language_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of two or three words that hold together best in each language."""
    return collocations(read_table(spark, base_dir, "documents"))
