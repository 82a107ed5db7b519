"""Watch sessions: periods in which a listing was fetched without a long gap, kept up to date as fetches arrive."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfspark.streaming.upsert import batch_staging, read_table, upsert_into

MICROS_PER_DAY = 86_400_000_000
CHANGES_SCHEMA = "listing_id long, start long, end long, n_fetches long"
STATE_SCHEMA = "starts array<long>, ends array<long>, counts array<long>"

Session = tuple[int, int, int]  # first and last fetch in microseconds, number of fetches


def join_sessions(sessions: Iterable[Session], max_gap: int) -> list[Session]:
    """Unite sessions whose distance is at most ``max_gap``; the result is in order of time."""
    joined: list[Session] = []
    for start, end, count in sorted(sessions):
        if joined and start - joined[-1][1] <= max_gap:
            first, last, before = joined[-1]
            joined[-1] = (first, max(last, end), before + count)
        else:
            joined.append((start, end, count))
    return joined


def sessions_of(moments: np.ndarray, max_gap: int) -> list[Session]:
    """The sessions that some fetches form by themselves."""
    moments = np.sort(moments)
    cuts = np.flatnonzero(np.diff(moments) > max_gap) + 1
    first, last = np.r_[0, cuts], np.r_[cuts, len(moments)]
    return [(int(moments[a]), int(moments[b - 1]), int(b - a)) for a, b in zip(first, last) if b > a]


def _session_changes(max_gap: int):
    """The stateful step for one listing: takes new fetches, gives sessions that changed.

    A session whose start moved or that was joined to an earlier one is given
    once more under its old start with no fetches, so that a table keyed by
    start can drop it.
    """
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = list(zip(*state.get)) if state.exists else []
        sessions = known
        if not state.hasTimedOut:
            for batch in batches:
                sessions = join_sessions([*sessions, *sessions_of(batch["at"].to_numpy("int64"), max_gap)], max_gap)
            gone = {s[0] for s in known} - {s[0] for s in sessions}
            changed = [s for s in sessions if s not in set(known)] + [(start, start, 0) for start in gone]
            if changed:
                yield pd.DataFrame([(key[0], *s) for s in changed], columns=["listing_id", "start", "end", "n_fetches"])
        # No fetch before the watermark is still to come, so only sessions within reach of it can change.
        watermark = state.getCurrentWatermarkMs()
        open_ = [s for s in sessions if s[1] + max_gap >= watermark * 1000]
        if open_:
            state.update(tuple(list(column) for column in zip(*open_)))
            state.setTimeoutTimestamp(max(watermark, min(s[1] for s in open_) // 1000 + max_gap // 1000) + 1)
        elif state.exists:
            state.remove()

    return step


def run_fetch_sessions(stream: DataFrame, table_dir: str, checkpoint_dir: str, max_gap_days: int = 7,
                       max_delay_days: int = 21, buckets: int = 64) -> None:
    """Maintain the sessions of every listing in the table at ``table_dir``; runs until all data available now is done.

    ``stream`` must deliver fetches in the order of ``loaded_at``, in batches of
    any size.  Fetches that took longer than ``max_delay_days`` to arrive are
    ignored, all others count once.  As no fetch is scraped after it arrives,
    the watermark never overtakes one that counts; behind it, both the request
    ids and the sessions that nothing can join any more leave the state.
    """
    delay = F.unix_micros("loaded_at") - F.unix_micros("scraped_at")
    counted = stream.filter(delay <= max_delay_days * MICROS_PER_DAY).select("listing_id", "request_id", "scraped_at")
    # Rows exactly at the watermark are late for Spark, hence the second.
    counted = counted.withWatermark("scraped_at", f"{max_delay_days * 86_400 + 1} seconds")
    counted = counted.dropDuplicates(["request_id", "scraped_at"])
    # Each listing's columns are turned into pandas by themselves, which is much slower for timestamps than for whole
    # numbers. The metadata marks the event time, without which the state could not expire.
    at = F.unix_micros("scraped_at").alias("at", metadata=counted.schema["scraped_at"].metadata)
    fetches = counted.select("listing_id", at)
    changes = fetches.groupBy("listing_id").applyInPandasWithState(
        _session_changes(max_gap_days * MICROS_PER_DAY), CHANGES_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_into(batch, table_dir, batch_staging(checkpoint_dir, batch_id), ["listing_id", "start"], buckets)

    query = (changes.writeStream.outputMode("update").foreachBatch(upsert)
                    .option("checkpointLocation", os.path.join(checkpoint_dir, "query"))
                    .trigger(availableNow=True).start())
    query.awaitTermination()


def fetch_sessions_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained sessions, those still open included."""
    return read_table(spark, table_dir).filter("n_fetches > 0").select(
        "listing_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "n_fetches")
