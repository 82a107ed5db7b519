"""Stock in time: survival of sizes, sets that sell out together, daily positions and price cuts, against independent results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations
from math import prod

import pytest

from shelfspark.plans import duckdb_sql as Q
from shelfspark.plans import stock, state
from tests.compare import assert_same_rows, duck

START = datetime(2026, 1, 5)
CASES = {
    "size_survival": (stock.size_survival, Q.SIZE_SURVIVAL_SQL),
    "daily_stock_snapshot": (stock.daily_stock_snapshot, Q.DAILY_STOCK_SNAPSHOT_SQL),
    "price_cut_check": (stock.price_cut_check, Q.PRICE_CUT_CHECK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_duckdb(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    want = duck(base, sql)
    assert len(want)
    assert_same_rows(job(spark, base), want)


def test_survival_of_a_hand_made_group(spark):
    """Six made-up spells: the textbook product, with open ones counted as long as they were seen."""
    spells = [("M", 1, True), ("M", 2, False), ("M", 3, True), ("M", 3, True), ("M", 5, False), ("M", 6, True), ("L", 4, False)]
    got = stock.survival_table(spark.createDataFrame(spells, "size_group string, days int, sold_out boolean")).collect()
    assert [(r.days, r.n_at_risk, r.n_sold_out, round(r.survival, 9)) for r in sorted(got, key=lambda r: r.days)] == [
        (1, 6, 1, round(5 / 6, 9)), (3, 4, 2, round(5 / 12, 9)), (6, 1, 1, 0.0)]


def test_spells_of_a_hot_listing(spark):
    """One made-up listing has most fetches; its spells equal those found by walking through them."""
    rng = random.Random(4)
    fetches = [(0 if k % 5 else k % 7, START + timedelta(hours=k), [s for s in "ABC" if rng.random() < 0.6]) for k in range(900)]
    want = set()
    for listing in {f[0] for f in fetches}:
        own = [f for f in fetches if f[0] == listing]
        for size in "ABC":
            began = None
            for _, at, stocked in own:
                if size in stocked and began is None:
                    began = at
                elif size not in stocked and began is not None:
                    want.add((listing, size, began, at, True))
                    began = None
            if began is not None:
                want.add((listing, size, began, own[-1][1], False))
    frame = spark.createDataFrame(fetches, "listing_id long, scraped_at timestamp, stocked array<string>")
    got = [tuple(r) for r in stock.stock_spells(frame).collect()]
    assert set(got) == want and len(got) == len(want)


@pytest.mark.parametrize("folder, share, count", [("sf001", 0.01, 5), ("odd", 0.02, 3)])
def test_sellout_sets_equal_counting_all(spark, request, folder, share, count):
    base = request.getfixturevalue(folder)
    gone = [r.removed for r in state.availability_change_events(spark, base).collect() if r.removed]
    needed = max(count, share * len(gone))
    sizes = Counter(s for g in gone for s in g)
    frequent, sets, n = {s for s in sizes if sizes[s] >= needed}, {}, 2
    while True:
        counts = Counter(c for g in gone for c in combinations(sorted(frequent.intersection(g)), n))
        found = {c: k for c, k in counts.items() if k >= needed}
        if not found:
            break
        sets, n = sets | found, n + 1
    want = {",".join(c): (len(c), k, round(k / len(gone), 9), round(k / len(gone) / prod(sizes[s] / len(gone) for s in c), 6))
            for c, k in sets.items()}
    rows = stock.size_sellout_sets(spark, base, share, count).collect()
    assert {r.sizes: (r.n_sizes, r.n_sellouts, round(r.share, 9), round(r.lift, 6)) for r in rows} == want
    assert len(rows) == len(want)


def test_no_sellouts_give_no_sets(spark):
    none = spark.createDataFrame([], "removed array<string>")
    assert stock.frequent_sets(none, "removed", 0.01, 5).isEmpty()


def test_cuts_with_changes_at_one_moment(spark):
    """Made-up changes: a later change at the same moment does not count, one exactly 30 days back neither."""
    at = lambda days: START + timedelta(days=days)
    changes = [(1, "a", at(0), 5.0, 9.0), (1, "b", at(30), 9.0, 8.0), (1, "c", at(30), 8.0, 3.0), (1, "d", at(59), 3.0, 7.0),
               (1, "e", at(60), 7.0, 0.0), (1, "f", at(61), 0.0, 4.0), (1, "g", at(62), 4.0, 2.0), (2, "h", at(62), 6.0, 5.0)]
    got = stock.checked_cuts(spark.createDataFrame(changes, "listing_id long, request_id string, scraped_at timestamp, old_price double, new_price double"))
    assert {r.request_id: (r.prior_low, r.real_pct) for r in got.collect()} == {
        "b": (9.0, 100 / 9), "c": (8.0, 62.5), "e": (3.0, 100.0), "g": (0.0, None), "h": (6.0, 100 / 6)}
