"""Token counts per document from one count per distinct piece of text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tokenizer import encoder, pieces, read_tokenizer
from shelfspark.session import new_output_dir

# A block holds documents of about this many characters; each has its own list of distinct pieces.
BLOCK_CHARS = 24_000_000
# Pieces are sent to the counting step, and back, in lists of this many.
PIECES_PER_ROW = 20_000


def _planes(values: np.ndarray) -> bytes:
    """32-bit integers byte by byte: all lowest bytes first.  Small numbers then compress well."""
    return values.astype("<u4").view("u1").reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


class _Block:
    """Documents with the frequencies of their pieces, which are numbered as they first appear."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids: list = []
        self.bytes: list[int] = []
        self.sizes: list[int] = []
        self.steps: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.chars = 0

    def add(self, doc_id, text: pa.StringScalar) -> None:
        data = text.as_buffer() or b""
        text = str(data, "utf-8")
        found, numbers = Counter(pieces(text)), self.numbers
        found.pop("", None)
        where = np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int64, len(found))
        order = np.argsort(where)
        self.ids.append(doc_id)
        self.bytes.append(len(data))
        self.sizes.append(len(found))
        self.steps.append(np.diff(where[order], prepend=0))
        self.counts.append(np.fromiter(found.values(), np.int64, len(found))[order])
        self.chars += len(text)

    def rows(self, block: int) -> Iterator[pa.RecordBatch]:
        """First the documents with their frequencies, then the pieces in lists."""
        join = lambda parts: _planes(np.concatenate(parts)) if parts else b""
        yield _stored(block, -1, ids=self.ids, bytes=self.bytes, sizes=self.sizes, steps=join(self.steps), counts=join(self.counts))
        words = list(self.numbers)
        for first in range(0, len(words), PIECES_PER_ROW):
            yield _stored(block, first, words=words[first:first + PIECES_PER_ROW])


_STORED = pa.schema([("block", pa.int64()), ("first", pa.int64()), ("ids", pa.list_(pa.int64())),
                     ("bytes", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("steps", pa.binary()), ("counts", pa.binary()),
                     ("words", pa.list_(pa.string()))])


def _stored(block: int, first: int, **values) -> pa.RecordBatch:
    row = {"block": block, "first": first} | values
    return pa.RecordBatch.from_arrays([pa.array([row.get(f.name)], f.type) for f in _STORED], schema=_STORED)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokens of every document's whole text: ``doc_id``, ``n_bytes``, ``n_tokens``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``.  The tokenizer must
    drop white space (``read_tokenizer`` checks it), so that a text has the
    tokens of its blank-separated pieces.

    1. Each task turns blocks of documents into frequencies of numbered pieces
       and one list of the block's distinct pieces; both are stored.
    2. The lists are dealt out by piece, and every distinct piece is encoded
       once.  A piece comes at most once from each block, so a frequent one is
       no hot key.
    3. Each block gets back the token count of its pieces, and a document's
       sum of frequency times count is its result.  No ids are kept.

    A NULL text has no tokens; repeated rows and NULL ids give a row each.
    """
    spark, spec = docs.sparkSession, read_tokenizer(tokenizer_path)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            texts = batch.column(1)
            for at, doc_id in enumerate(batch.column(0).to_pylist()):
                block.add(doc_id, texts[at])
                if block.chars >= BLOCK_CHARS:
                    yield from block.rows(number)
                    number, block = number + 1, _Block()
        if block.ids:
            yield from block.rows(number)

    path = new_output_dir(spark, "token_counts")
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
         .mapInArrow(frequencies, "block long, first long, ids array<long>, bytes array<long>, sizes array<long>, "
                                  "steps binary, counts binary, words array<string>")
         .write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last, n = encoder(spec).encode_pieces, None, 0
        for batch in batches:
            runs = batch.column(0).to_pylist()  # sorted: equal pieces follow each other
            distinct = list(dict.fromkeys(runs))
            counts = dict(zip(distinct, ([n] if distinct[:1] == [last] else []) + [
                len(ids) for ids in encode(distinct[distinct[:1] == [last]:])]))
            last, n = distinct[-1], counts[distinct[-1]]
            of, numbers = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            order = np.lexsort([numbers, of])
            blocks, first = np.unique(of[order], return_index=True)
            tokens = np.array([counts[w] for w in runs])[order]
            parts = zip(np.split(numbers[order], first[1:]), np.split(tokens, first[1:]))
            packed = [(_planes(np.diff(n, prepend=0)), _planes(t)) for n, t in parts]
            yield pa.RecordBatch.from_arrays([pa.array(blocks), *(pa.array(c, pa.binary()) for c in zip(*packed))],
                                             names=["block", "steps", "tokens"])

    listed = stored.filter("first >= 0").select("block", "first", F.posexplode("words").alias("at", "piece"))
    counted = (listed.select("piece", "block", (F.col("first") + F.col("at")).cast("int").alias("number"))
                     .repartition("piece").sortWithinPartitions("piece")
                     .mapInArrow(count_pieces, "block long, steps binary, tokens binary"))

    def total(key, blocks: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        numbers = [np.cumsum(_from_planes(x)) for x in counts["steps"]]
        tokens = np.zeros(1 + sum(map(len, numbers)), np.int64)
        for at, found in zip(numbers, counts["tokens"]):
            tokens[at] = _from_planes(found)
        row = blocks.iloc[0]
        sizes = np.asarray(row["sizes"], np.int64)
        steps, times = _from_planes(row["steps"]), _from_planes(row["counts"])
        ends = np.cumsum(sizes)
        run = np.cumsum(steps)
        before = np.concatenate([[0], run])[ends - sizes]  # the numbers start anew in each document
        sums = np.concatenate([[0], np.cumsum(tokens[run - np.repeat(before, sizes)] * times)])
        return pd.DataFrame({"doc_id": pd.array(list(row["ids"]), "Int64"), "n_bytes": row["bytes"],
                             "n_tokens": sums[ends] - sums[ends - sizes]})

    blocks = stored.filter("first < 0").select("block", "ids", "bytes", "sizes", "steps", "counts")
    return (blocks.groupBy("block").cogroup(counted.groupBy("block"))
                  .applyInPandas(total, "doc_id long, n_bytes long, n_tokens long"))
