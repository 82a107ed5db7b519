"""Plan properties of the core jobs, and correctness when one key holds most rows."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from shelfspark.operators.joins import broadcast_if_small
from shelfspark.operators.quality import dedup_audit, dedup_rows
from shelfspark.plans import catalog as C
from shelfspark.plans import reports as R
from shelfspark.plans import state as S


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [C.enriched, C.inventory_size_share, C.filter_sizes, C.canonical_brand,
                                 S.price_change_events, R.status_cube, R.daily_retailer_availability])
def test_core_plans_stay_in_the_jvm(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_enrichment_plan_prunes_and_broadcasts(spark, sf0001):
    plan = _plan(C.enriched(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SinglePartition" not in plan
    listing_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "request_id" in line][0]
    for unused in ("url", "image_urls", "loaded_at"):
        assert unused not in listing_scan
    assert "SortAggregate" not in plan


def test_latest_state_is_an_aggregate_not_a_window(spark, sf0001):
    plan = _plan(S.latest_state(S.tables.listings(spark, sf0001)))
    # Map-side partial aggregation: a hot listing is reduced in every task before the shuffle.
    assert "partial_max_by" in plan
    assert "Window" not in plan


def _hot_rows(n_hot=4000, n_other=1000):
    # Made-up fetches: listing 7 holds 80% of rows, many of them exact copies.
    rows = [(7, f"r{i % 1500}", i % 1500, f"v{i % 1500}") for i in range(n_hot)]
    rows += [(100 + i % 50, f"o{i}", i, f"w{i}") for i in range(n_other)]
    return rows


def test_hot_key_sequence_plan_is_range_sliced(spark):
    df = spark.createDataFrame(_hot_rows(), "listing_id long, request_id string, ts long, payload string")
    seq = S.with_previous(df.dropDuplicates(), "listing_id", ("ts", "request_id"), ("payload",), partitions=6)
    plan = _plan(seq)
    assert "Window" in plan
    hot = seq.filter(F.col("listing_id") == 7).orderBy("ts", "request_id").collect()
    assert hot[0].prev_payload is None
    assert all(b.prev_payload == a.payload for a, b in zip(hot, hot[1:]))


def test_wide_lookups_are_not_broadcast(spark):
    rows = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000))
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(broadcast_if_small(rows)) and hinted(broadcast_if_small(rows.limit(0)))
    assert not hinted(broadcast_if_small(rows, max_bytes=5000))


def test_previous_values_take_one_pass_over_the_slices(spark):
    """Keys that span several slices, one of them NULL, and keys that begin inside a slice."""
    rows = [(k, n, n * 10) for k, size in ((None, 40), ("a", 200), ("b", 3), ("c", 150), ("d", 1)) for n in range(size)]
    df = spark.createDataFrame(rows, "k string, at long, v long").repartition(5)
    seq = S.with_previous(df, "k", ("at",), ("v",), partitions=9)
    assert "Union" not in _plan(seq)
    assert {(r.k, r.at): r.prev_v for r in seq.collect()} == {(k, n): v - 10 if n else None for k, n, v in rows}
