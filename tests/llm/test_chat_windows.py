"""Windows of turns keep to their budget, whatever the lengths."""

from __future__ import annotations

import os
import random

from shelfspark.llm.chat import Turn, turn_windows
from shelfspark.llm.queries import tokenizer_path
from shelfspark.llm.tokenizer import LONGEST_CACHED_PIECE, PieceEncoder, read_tokenizer


def test_windows_keep_to_the_budget():
    rng = random.Random(8)
    for _ in range(500):
        # Made-up turns; their texts are their places.
        sizes = [rng.choice([5, 20, 60, 95, 130]) for _ in range(rng.randint(1, 30))]
        turns = [Turn("system" if k == 0 and rng.random() < 0.7 else "user", str(k), n) for k, n in enumerate(sizes)]
        new = []
        for window, repeated in turn_windows(iter(turns), budget=100, history=40):
            assert sum(t.tokens for t in window) <= 100 or len(window) == 1
            places = [int(t.text) for t in window]
            led = turns[0].role == "system" and places[0] == 0
            run = places[1:] if led else places
            assert run == list(range(run[0], run[0] + len(run))) if run else True
            if new and turns[0].role == "system" and turns[0].tokens <= 50 and turns[0].tokens + window[repeated].tokens <= 100:
                assert led
            assert sum(t.tokens for t in window[led:repeated]) <= 40
            new += places[repeated:]
        assert new == list(range(len(turns)))


def test_long_system_turn_is_not_repeated():
    turns = [Turn("system", "s", 1900), *[Turn("user", str(k), 300) for k in range(20)]]
    windows = list(turn_windows(iter(turns), budget=2048, history=256))
    assert [sum(t.tokens for t in w) for w, _ in windows] == [1900, 1800, 1800, 1800, 600]


def test_long_pieces_are_not_kept():
    encoder = PieceEncoder(read_tokenizer(tokenizer_path()))
    lines = ["語" * 400 + str(k) for k in range(50)] + ["short"]
    first = encoder.encode([" ".join(lines), lines[0]])
    assert encoder.encode([" ".join(lines), lines[0]]) == first and first[0].startswith(first[1])
    assert max(map(len, encoder._ids)) <= LONGEST_CACHED_PIECE and "short" in encoder._ids
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
