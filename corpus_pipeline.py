"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of the stored tables.  ``run`` stores what each one returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.exact_dedup import exact_duplicates
from shelfspark.llm.mixing import mix_sources
from shelfspark.llm.near_dup import near_duplicates
from shelfspark.llm.packing import pack_documents
from shelfspark.llm.quality_crf import keep_good
from shelfspark.llm.queries import END_ID, GOOD_SCORE, SOURCE_WEIGHTS, quality_field, tokenizer_path
from shelfspark.llm.text import one_blank, text_or_empty
from shelfspark.operators.joins import broadcast_if_small
from shelfspark.session import new_output_dir
from shelfspark.sources.tables import read_table, write_parquet


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the learned judge of quality accepts."""
    return keep_good(docs, quality_field(spark, base_dir), GOOD_SCORE)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each whole in ``document``, under a number of their own in ``doc_id``.

    Rows can then be told apart that share an id or have none.  ``docs`` comes
    straight from stored files, which Spark reads in the same partitions each
    time, so a row's number stays the same.
    """
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("document"))


def kept_documents(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents of ``rows`` (from ``numbered``) that ``judged`` (``doc_id``, ``kept``) does not drop."""
    dropped = judged.filter(~F.col("kept")).select("doc_id").checkpoint()
    return rows.join(broadcast_if_small(dropped), "doc_id", "left_anti").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of all that differ in white space only."""
    rows = numbered(docs)
    texts = rows.select("doc_id", one_blank(text_or_empty("document.text")).alias("text"))
    return kept_documents(rows, exact_duplicates(texts))


def different_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    rows = numbered(docs)
    return kept_documents(rows, near_duplicates(rows.select("doc_id", "document.text")))


def balanced_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    rows = numbered(docs)
    mixed = mix_sources(rows.select("doc_id", "document.text", "document.source"), SOURCE_WEIGHTS)
    copies = mixed.filter("copies > 0").select("doc_id", "copies").checkpoint()
    taken = rows.join(broadcast_if_small(copies), "doc_id")
    return taken.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' tokens in full sequences, one row per piece."""
    return pack_documents(docs, tokenizer_path(), END_ID)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", different_documents),
    ("source mix", balanced_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, base_dir), new_output_dir(spark, name.replace(" ", "_")))
    return docs
