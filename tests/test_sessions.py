"""Watch sessions from a stream equal those found in all fetches at once, whatever the batches."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from shelfspark.streaming import jobs, sessions

START = datetime(2026, 1, 5)
SCHEMA = "listing_id long, request_id string, scraped_at timestamp, loaded_at timestamp"


def expected(rows, max_gap=timedelta(days=7), max_delay=timedelta(days=21)):
    """Sessions by walking through each listing's fetches in order."""
    found = []
    for listing, _, scraped, loaded in sorted(set(rows), key=lambda r: (r[0], r[2])):
        if loaded - scraped > max_delay:
            continue
        if found and found[-1][0] == listing and scraped - found[-1][2] <= max_gap:
            found[-1][2], found[-1][3] = scraped, found[-1][3] + 1
        else:
            found.append([listing, scraped, scraped, 1])
    return sorted(map(tuple, found))


@pytest.mark.parametrize("batches", [1, 5])
def test_sessions_do_not_depend_on_batches(spark, tmp_path, batches):
    """Made-up fetches of a hot and some rare listings: late ones, copies, gaps of exactly seven days."""
    rng = random.Random(8)
    rows = []
    for k in range(500):
        listing = 0 if k % 3 == 0 else rng.randint(1, 60)
        scraped = START + timedelta(days=rng.randint(0, 150), hours=rng.choice([0, 0, 5]))
        late = timedelta(days=rng.choice([0, 0, 0, 0, 3, 12, 20, 21, 22]))
        rows += [(listing, f"r{k}", scraped, scraped + late)] * rng.choice([1, 1, 1, 2])
    rows.sort(key=lambda r: r[3])
    landing, table, checkpoint = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    size = -(-len(rows) // batches)
    for at in range(0, len(rows), size):
        spark.createDataFrame(rows[at:at + size], SCHEMA).write.mode("append").parquet(landing)
        stream = jobs.listing_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema)
        sessions.run_fetch_sessions(stream, table, checkpoint, buckets=2)
    got = sorted(tuple(r) for r in sessions.fetch_sessions_table(spark, table).collect())
    assert got == expected(rows)
    # Listings last seen long before the watermark have left the state.
    kept = spark.read.format("statestore").option("path", f"{checkpoint}/query").option("operatorId", 0).load().count()
    ends = {}
    for listing, _, end, _ in got:
        ends[listing] = max(end, ends.get(listing, end))
    newest = max(r[2] for r in rows if r[3] - r[2] <= timedelta(days=21))
    assert kept == sum(end + timedelta(days=7) >= newest - timedelta(days=21, seconds=1) for end in ends.values()) < len(ends)


def test_the_stateful_step_gets_whole_numbers_only(spark, tmp_path, monkeypatch):
    """Made-up fetches of two listings; a timestamp column would be converted for each listing anew."""
    session_changes = sessions._session_changes

    def checked_changes(max_gap):
        step = session_changes(max_gap)

        def checked(key, batches, state):
            batches = list(batches)
            if not state.hasTimedOut:
                assert {str(kind) for batch in batches for kind in batch.dtypes} == {"int64"}
            yield from step(key, iter(batches), state)

        return checked

    monkeypatch.setattr(sessions, "_session_changes", checked_changes)
    rows = [(listing, f"r{listing}-{day}", START + timedelta(days=day), START + timedelta(days=day))
            for listing in (1, 2) for day in (0, 3, 40)]
    landing, table, checkpoint = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(landing)
    stream = jobs.listing_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema)
    sessions.run_fetch_sessions(stream, table, checkpoint, buckets=2)
    assert sorted(tuple(r) for r in sessions.fetch_sessions_table(spark, table).collect()) == expected(rows)


def test_sessions_of_unordered_moments():
    assert sessions.sessions_of(np.array([30, 1, 5, 12, 1]), 7) == [(1, 12, 4), (30, 30, 1)]
    assert sessions.sessions_of(np.array([], "int64"), 7) == []
    assert sessions.join_sessions([(20, 25, 2), (1, 12, 4), (13, 19, 1), (40, 41, 2)], 7) == [(1, 25, 7), (40, 41, 2)]
