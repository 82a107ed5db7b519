"""CSV export of the star schema and its read-back check."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

STAR_TABLES = ("dim_product", "dim_retailer", "dim_size", "fact_product_sales")

# Texts keep their outer white space, and a quote inside one is doubled.
FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Files with line breaks inside texts are read by one task each, so their size is bounded.
ROWS_PER_FILE = 2_000_000
# Rows are compared by the digests of this many groups first.
SLOTS = 4096


def write_csv_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table to its own CSV folder under ``out_dir``, with a header, replacing old output.

    Each folder holds part files written in parallel by the tasks; nothing
    is merged into one file on the driver.
    """
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").options(**FORMAT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
        paths[name] = path
    return paths


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder with a declared schema (no inference pass)."""
    return spark.read.schema(schema).options(**FORMAT, multiLine=True).csv(path)


def _normalised(df: DataFrame) -> DataFrame:
    """Strings trimmed with '' read as NULL: what the CSV format can keep apart."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            t = F.trim(c)
            c = F.when(t == "", F.lit(None).cast("string")).otherwise(t)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _digests(df: DataFrame) -> DataFrame:
    """Per slot (by hash of the whole row): the number of rows and sums of two 64-bit hashes, in halves that can't overflow."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    parts = [*columns, *[c.isNull() for c in columns]]
    hashed = df.select(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit("second"), *parts).alias("b"))
    halves = [half(F.col(c)) for c in "ab" for half in (lambda h: h.bitwiseAND(F.lit(0xFFFFFFFF)), lambda h: F.shiftright(h, 32))]
    sums = F.array(F.count(F.lit(1)), *[F.sum(h) for h in halves])
    return hashed.groupBy(F.pmod("a", F.lit(SLOTS)).alias("slot")).agg(sums.alias("digest"))


def _in_slots(df: DataFrame, slots: list[int]) -> DataFrame:
    columns = [F.col(f"`{c}`") for c in df.columns]
    return df.filter(F.pmod(F.xxhash64(*columns, *[c.isNull() for c in columns]), F.lit(SLOTS)).isin(slots))


def n_unmatched(rows: DataFrame, others: DataFrame) -> tuple[int, int, int]:
    """Numbers of ``rows``, of ``others``, and of ``rows`` left when each is struck off against an equal one of ``others``.

    Every row is read and goes into the digest of its slot.  Where digests are
    equal, so are the rows; only those of other slots are shuffled and compared
    column by column (``exceptAll``).
    """
    found, wanted = ({r.slot: r.digest for r in _digests(df).collect()} for df in (rows, others))
    differ = [slot for slot, digest in found.items() if wanted.get(slot) != digest]
    left = _in_slots(rows, differ).exceptAll(_in_slots(others, differ)).count() if differ else 0
    return sum(d[0] for d in found.values()), sum(d[0] for d in wanted.values()), left


def roundtrip_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                     paths: Mapping[str, str]) -> DataFrame:
    """One row per table: rows written, rows read back, and read rows matching no written row.

    ``tables`` are the DataFrames that were written (read from a stored
    table, so they are stable).  Repeated rows must match as often as they
    occur; see :func:`n_unmatched`.
    """
    rows = []
    for name, written in tables.items():
        back = read_csv_table(spark, paths[name], written.schema)
        n_read, n_written, n_mismatch = n_unmatched(_normalised(back), _normalised(written))
        rows.append((name, n_written, n_read, n_mismatch))
    return spark.createDataFrame(rows, "table_name string, n_written bigint, n_read bigint, n_mismatch bigint")
