"""Formatting conversations for training, in windows of a token budget."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tokenizer import encoder, read_tokenizer

START, END = "<|im_start|>", "<|im_end|>"
# Tokens that the marks of one turn take.
MARK_TOKENS = 4
ROWS_PER_BATCH = 500

WINDOWS = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("repeated", pa.int64()), ("n_turns", pa.int64()), ("n_tokens", pa.int64())])
TURNS = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("place", pa.int64()), ("role", pa.string()),
                   ("text", pa.string()), ("learned", pa.string()), ("window_chars", pa.int64())])


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escape(text: str) -> str:
    r"""Keep control strings out of a text: ``<|`` gets a backslash inside, ``<\|`` a second one, and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _header(role: str) -> str:
    return START + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"


def _role(header: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], header))


def turn_windows(turns: Iterable[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Windows of whole turns within ``budget`` tokens, and how many turns at their start are repeated.

    A window takes turns while they fit.  The next one begins with the
    conversation's opening system turn, if there is one, and with the longest
    run of turns before its first new one that has at most ``history`` tokens
    and leaves that turn its room; prefix sums of the window's tokens tell where
    this run begins.  The opening turn is left out where the new turn does not fit
    behind it, and is never repeated if it takes more than half of the budget.  So
    only a turn that is itself too long makes a window too long, and that window
    has no other turn.  Only one window is held at a time.
    """
    opening: list[Turn] | None = None
    window: list[Turn] = []
    sums, repeated, led = [0], 0, 0
    for turn in turns:
        if len(window) > repeated and sums[-1] + turn.tokens > budget:
            yield window, repeated
            if opening is None:
                opening = [t for t in window[:1] if t.role == "system"]
                led = len(opening)
            length = sum(t.tokens for t in opening)
            kept = opening if 2 * length <= budget and length + turn.tokens <= budget else []
            room = min(history, budget - turn.tokens - sum(t.tokens for t in kept))
            window = kept + window[max(led, bisect_left(sums, sums[-1] - room)):]
            led = len(kept)
            sums, repeated = [0, *accumulate(t.tokens for t in window)], len(window)
        window.append(turn)
        sums.append(sums[-1] + turn.tokens)
    if len(window) > repeated:
        yield window, repeated


def format_window(turns: list[Turn], repeated: int) -> tuple[str, list[dict[str, int]]]:
    """The turns in the template, and where the texts to be learned are: those of new assistant turns."""
    parts, loss, at = [], [], 0
    for k, turn in enumerate(turns):
        head, body = _header(turn.role), escape(turn.text)
        if turn.role == "assistant" and k >= repeated:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), loss


def read_window(text: str) -> Iterator[tuple[str, str, int]]:
    """Role and text of each turn in a formatted window, and where its text begins."""
    at = 0
    for turn in text.split(START)[1:]:
        header, _, body = turn.partition("\n")
        yield _role(header), unescape(body[:-len(END) - 1]), at + len(START) + len(header) + 1
        at += len(START) + len(turn)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    ready = []
    for row in rows:
        ready.append(row)
        if len(ready) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)
            ready = []
    if ready:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)


def format_conversations(turns: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """Format conversations for training in windows of at most ``budget`` tokens.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken
    in order of ``turn`` (ties by role, then text) and never cut; see
    ``turn_windows`` for where windows begin and end.  Tokens are those of the
    tokenizer file plus four for a turn's marks.  Each task reads its
    conversations as a sorted stream, so a very long one needs no more memory.

    One row per window: ``conv_id``, ``window`` (from 0), ``text``, ``loss``
    (spans of ``text``, in characters, that are to be learned: each assistant
    text in the first window that has it), ``repeated`` (turns at the start that
    earlier windows had), ``n_turns`` and ``n_tokens``.

    NULL roles and texts are empty, a NULL ``turn`` comes first, turns without
    ``conv_id`` are one conversation, and repeated rows are turns of their own.
    """
    spec = read_tokenizer(tokenizer_path)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec).encode

        def read():
            for batch in batches:
                ids, _, roles, texts = (c.to_pylist() for c in batch.columns)
                for conv_id, role, text, tokens in zip(ids, roles, texts, encode(texts)):
                    yield conv_id, Turn(role, text, len(tokens) // 4 + MARK_TOKENS)

        def formatted():
            for conv_id, group in groupby(read(), key=lambda row: row[0]):
                for number, (window, repeated) in enumerate(turn_windows((t for _, t in group), budget, history)):
                    yield (conv_id, number, *format_window(window, repeated), repeated, len(window),
                           sum(t.tokens for t in window))

        return _batches(formatted(), WINDOWS)

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
                .mapInArrow(windows, "conv_id long, window long, text string, "
                                     "loss array<struct<start:long,end:long>>, repeated long, n_turns long, n_tokens long"))


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns back from formatted windows, each once.

    One row per turn: ``conv_id``, ``window`` and ``place`` (their order),
    ``role``, ``text``, ``learned`` (what the loss spans cover of it, unescaped;
    NULL if nothing) and ``window_chars`` (the window's length, on its first
    new turn; else 0).
    """
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read():
            for row in (row for batch in batches for row in batch.to_pylist()):
                spans = {s["start"]: s["end"] for s in row["loss"]}
                for place, (role, text, at) in enumerate(read_window(row["text"])):
                    if place >= row["repeated"]:
                        learned = unescape(row["text"][at:spans.pop(at)]) if at in spans else None
                        yield (row["conv_id"], row["window"], place, role, text, learned,
                               len(row["text"]) if place == row["repeated"] else 0)

        return _batches(read(), TURNS)

    return windows.select("conv_id", "window", "text", "loss", "repeated").mapInArrow(
        turns, "conv_id long, window long, place long, role string, text string, learned string, window_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of whole conversations from ``read_turns``, to compare with what was formatted.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line feed, text, line
    feed of each turn), ``loss_chars`` and ``loss_sha256`` (over the learned
    texts) and ``formatted_chars``.  Digests are updated turn by turn.
    """
    from hashlib import sha256

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))

        def digests():
            for conv_id, group in groupby(rows, key=lambda row: row[0]):
                n = loss_chars = chars = 0
                whole, loss = sha256(), sha256()
                for _, _, _, role, text, learned, window_chars in group:
                    n, chars = n + 1, chars + window_chars
                    whole.update(f"{role}\n{text}\n".encode())
                    if learned is not None:
                        loss_chars += len(learned)
                        loss.update(learned.encode())
                yield conv_id, n, whole.hexdigest(), loss_chars, loss.hexdigest(), chars

        return _batches(digests(), schema)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "window", "place")
                 .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long"))
