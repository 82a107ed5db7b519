"""Packing token sequences into fixed windows with minimum bin slack."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tokenizer import encoder, read_tokenizer

# Remainders are held back until they would fill this many windows, then packed down to half of it.
WINDOWS_IN_HAND = 128
# Texts are encoded, and results handed to Spark, in groups of about this many bytes.
GROUP_BYTES = 4 << 20

PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def fullest_window(counts: dict[int, int], capacity: int) -> list[int]:
    """Lengths, each at most as often as ``counts`` has it, whose sum comes closest to ``capacity``.

    The longest length is always taken, so hard ones do not pile up.  The sums
    that the others can reach are the bits of one integer: adding ``k`` pieces
    of a length shifts it.  Each length enters in groups of 1, 2, 4 ... pieces,
    and the search ends as soon as the window can be full.  Going back through
    the integers tells which groups make up the best sum.
    """
    longest = max(counts)
    mask = (1 << (capacity + 1)) - 1
    reach = 1 << longest
    steps = []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), capacity // length)
        group = 1
        while left > 0 and not reach >> capacity:
            group = min(group, left)
            steps.append((length, group, reach))
            reach |= (reach << (length * group)) & mask
            left -= group
            group *= 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, [longest]
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * group
            total -= length * group
    return chosen


class _Packer:
    """Takes encoded documents one by one and gives finished windows of pieces.

    A piece is (doc_id, start, ids, doc_tokens).
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.pieces: dict[int, list[tuple]] = {}
        self.tokens = 0

    def add(self, doc_id, ids: bytes) -> Iterator[list[tuple]]:
        n, size = len(ids) // 4, self.capacity
        for start in range(0, n - size + 1, size):
            yield [(doc_id, start, ids[4 * start:4 * (start + size)], n)]
        if rest := n % size:
            self.pieces.setdefault(rest, []).append((doc_id, n - rest, ids[4 * (n - rest):], n))
            self.tokens += rest
        if self.tokens > WINDOWS_IN_HAND * size:
            while self.tokens > WINDOWS_IN_HAND * size // 2:
                yield self._take()

    def _take(self) -> list[tuple]:
        window = []
        for length in fullest_window({n: len(p) for n, p in self.pieces.items()}, self.capacity):
            window.append(self.pieces[length].pop())
            if not self.pieces[length]:
                del self.pieces[length]
            self.tokens -= length
        return window

    def finish(self) -> Iterator[list[tuple]]:
        """The pieces in hand: full windows while there are any, then cut ones.

        What no longer fills a window exactly is laid end to end and cut at the
        window's size; the last cuts have sizes that are powers of two.
        """
        rest: list[tuple] = []
        while self.pieces:
            window = self._take()
            if sum(len(p[2]) for p in window) == 4 * self.capacity:
                yield window
            else:
                rest += window
        left = sum(len(p[2]) for p in rest) // 4
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                doc_id, start, ids, n = rest.pop()
                if len(ids) > 4 * room:
                    rest.append((doc_id, start + room, ids[4 * room:], n))
                    ids = ids[:4 * room]
                window.append((doc_id, start, ids, n))
                room -= len(ids) // 4
            yield window


def _rows(windows: list[list[tuple]], first: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in PIECE_SCHEMA]
    for k, window in enumerate(windows):
        offset = 0
        for doc_id, start, ids, n in window:
            length = len(ids) // 4
            for column, value in zip(columns, (doc_id, start, length, ids, n, first + k, offset)):
                column.append(value)
            offset += length
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA)],
                                      schema=PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pack the documents' tokens into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are
    not read.  A document is its text's ids and ``end_id``; a NULL text is
    empty.  Only what is longer than a window is cut, into full windows and a
    remainder; each window then takes the remainders that fill it best (see
    ``fullest_window``).  Each task packs what it reads, holding a bounded
    number of windows, and cuts its last few remainders so that none of its
    windows needs padding: their sizes are ``capacity`` or, at most once each,
    smaller powers of two.  Nothing is shuffled, and a sequence never depends
    on another task, so a repeated task repeats whole sequences.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Repeated rows and NULL
    ids are documents of their own; an empty table gives no rows.
    """
    spec = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(spec).encode, _Packer(capacity)
        number = TaskContext.get().partitionId() << 36
        ready: list[list[tuple]] = []

        def flush(windows, least):
            nonlocal number, ready
            for window in windows:
                ready.append(window)
                if len(ready) * capacity * 4 >= least:
                    yield _rows(ready, number)
                    number += len(ready)
                    ready = []

        for batch in batches:
            texts = batch.column(1)
            for at, doc_id in enumerate(batch.column(0).to_pylist()):
                ids = encode([texts[at].as_py() or ""])[0] + end
                yield from flush(packer.add(doc_id, ids), GROUP_BYTES)
        yield from flush(packer.finish(), GROUP_BYTES)
        if ready:
            yield _rows(ready, number)

    schema = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, schema)
