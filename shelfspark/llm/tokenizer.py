"""Fast repeated use of a tokenizer whose tokens never span white space."""

from __future__ import annotations

import os
from array import array

# Distinct pieces of text kept with their ids in each Python process (about 150 bytes each, 700 at most).
MAX_CACHED_PIECES = 1_000_000
# Longer pieces, such as lines in scripts without blanks, are not kept.
LONGEST_CACHED_PIECE = 64
# The first capital whose lower case is more than one letter; those before it stay whole words.
LATIN_END = "\u0130"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, to be shipped inside tasks.

    Executors then need no copy of the file.  The file must describe a
    tokenizer that drops white space, so that a text's ids are the ids of its
    blank-separated pieces put together; any other raises ``ValueError``.
    """
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        spec = f.read()
    tok = Tokenizer.from_str(spec)
    parts = [tok.encode(t, add_special_tokens=False).ids for t in ("ab", "Cd.", "ab \n Cd.")]
    if parts[0] + parts[1] != parts[2]:
        raise ValueError(f"{path}: its tokens depend on the white space around them")
    return spec


def pieces(text: str) -> list[str]:
    """The text cut at blanks and line feeds; other white space stays inside a piece."""
    return text.replace("\n", " ").split(" ")


def is_latin(word: str) -> bool:
    """Whether ``word`` is letters of the Latin blocks only."""
    return word.isalpha() and max(word) < LATIN_END


class PieceEncoder:
    """Token ids of blank-separated pieces, each distinct piece encoded once while cached."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letters = self._letter_table()
        self._signs = dict(zip(".,", self._encode_all([".", ","])))
        self._ids: dict[str, bytes] = {"": b""}

    def _letter_table(self) -> dict[int, str] | None:
        """What the model sees of each Latin letter, if words of letters reach it whole; else None."""
        tok = self._tokenizer
        if tok.normalizer is None or tok.pre_tokenizer is None:
            return None
        seen = lambda text: [p for p, _ in tok.pre_tokenizer.pre_tokenize_str(tok.normalizer.normalize_str(text))]
        letters = "".join(c for c in map(chr, range(ord(LATIN_END))) if c.isalpha())
        table = {ord(c): "".join(seen(c)) for c in letters}
        return table if seen(letters) == [letters.translate(table)] else None

    def _encode_all(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode_pieces(self, words: list[str]) -> list[list[int]]:
        """The ids of each piece.

        Words of Latin letters, also with a full stop or comma behind them, go
        to the tokenizer's model directly, which takes a third of the time.
        """
        out, others, letters, tokenize = [], [], self._letters, self._tokenizer.model.tokenize
        for w in words:
            stem = w[:-1] if w[-1] in ".," else w
            if letters and is_latin(stem):
                ids = [t.id for t in tokenize(stem.translate(letters))]
                out.append(ids if stem is w else ids + self._signs[w[-1]])
            else:
                others.append(len(out))
                out.append([])
        for at, ids in zip(others, self._encode_all([words[k] for k in others])):
            out[at] = ids
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self._ids) > MAX_CACHED_PIECES:
            self._ids = {"": b""}
        out = []
        for text in texts:
            words, ids = pieces(text), self._ids
            try:
                out.append(b"".join([ids[w] for w in words]))
            except KeyError:
                new = list({w for w in words if w not in ids})
                ids.update(zip(new, (array("I", found).tobytes() for found in self.encode_pieces(new))))
                out.append(b"".join([ids[w] for w in words]))
                for w in new:
                    if len(w) > LONGEST_CACHED_PIECE:
                        del ids[w]
        return out


_encoders: dict[str, PieceEncoder] = {}


def encoder(spec: str) -> PieceEncoder:
    """This process's encoder for ``spec``; its cache lives on from task to task."""
    if spec not in _encoders:
        _encoders.clear()
        _encoders[spec] = PieceEncoder(spec)
    return _encoders[spec]
