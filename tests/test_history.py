"""Versions of listings, as-of prices, alternatives in stock, field types and the JSON catalog, against independent results."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from shelfspark.operators.sequences import carry_forward, running_sums
from shelfspark.plans import history as H
from shelfspark.plans import star, state
from shelfspark.plans.duckdb_sql import LISTING_HISTORY_SQL, LISTINGS_ENRICHED_SQL
from shelfspark.sources import tables
from tests.compare import assert_same_rows, duck

START = datetime(2026, 1, 5)


# ---------------------------------------------------------------- sequences of a hot key

@pytest.fixture(scope="module")
def hot_rows(spark):
    """One key has most rows, with long runs of NULL."""
    rng = random.Random(3)
    rows = [("hot" if k % 10 else f"k{k % 70}", k, rng.randint(0, 9) if rng.random() < 0.01 else None) for k in range(3000)]
    return rows, spark.createDataFrame(rows, "key string, at int, value int").repartition(6).cache()


def test_carry_forward_over_slices(hot_rows):
    rows, frame = hot_rows
    last, want = {}, {}
    for key, at, value in rows:
        last[key] = value if value is not None else last.get(key)
        want[at] = last[key]
    assert {r.at: r.value for r in carry_forward(frame, "key", ["at"], "value", 7).collect()} == want


def test_running_sums_over_slices(hot_rows):
    rows, frame = hot_rows
    total, want = Counter(), {}
    for key, at, _ in rows:
        total[key] += at % 3
        want[at] = total[key]
    got = running_sums(frame.withColumn("n", F.col("at") % 3), "key", ["at"], ["n"], 7).collect()
    assert {r.at: r.n for r in got} == want and all(r.total_n == total[r.key] for r in got)


# ---------------------------------------------------------------- versions and prices

@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_listing_history_matches_duckdb(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(H.listing_history(spark, base), duck(base, LISTING_HISTORY_SQL))


def test_last_version_agrees_with_latest_state(spark, sf0001):
    last = H.listing_history(spark, sf0001).filter("valid_to is null").select("listing_id", "product_name", "total_sizes")
    latest = state.listing_latest_state(spark, sf0001).select("listing_id", "product_name", "total_sizes")
    assert last.exceptAll(latest).isEmpty() and last.count() == latest.count()


def test_known_prices_are_those_of_the_moment(spark):
    """Made-up versions and records of a hot listing and some others."""
    rng = random.Random(5)
    at = lambda: START + timedelta(hours=rng.randint(0, 400))
    versions = {(0 if rng.random() < 0.7 else rng.randint(1, 5), at()): rng.choice([None, 0.0, 10.0, 12.5]) for _ in range(200)}
    history, count = [], Counter()
    for (listing, start), price in sorted(versions.items()):
        count[listing] += 1
        history.append((listing, count[listing], start, price))
    records = [(k, rng.choice([0, 0, 0, 1, 2, 6, None]), rng.choice([at(), at(), None]), rng.choice(["11", " 10.00 ", "$3", None])) for k in range(500)]
    got = H.known_prices(spark.createDataFrame(records, "line_id long, listing_id long, scraped_at timestamp, mrp string"),
                         spark.createDataFrame(history, "listing_id long, version int, valid_from timestamp, price double")).collect()
    want = {}
    for line, listing, moment, mrp in records:
        if listing is None or moment is None:
            continue
        price = {"11": 11.0, " 10.00 ": 10.0}.get(mrp)
        version, known = max(((v, p) for i, v, start, p in history if i == listing and start <= moment), default=(None, None),
                             key=lambda x: x[0])
        want[line] = (price, version, known, 100 * (price - known) / known if price is not None and known else None)
    assert {r.line_id: (r.drop_price, r.known_version, r.known_price, r.pct_change) for r in got} == want and len(got) == len(want)


def test_drop_price_asof_has_every_usable_record(spark, odd):
    accepted = state.listing_json_ingest(spark, odd).filter("listing_id is not null and scraped_at is not null")
    out = H.drop_price_asof(spark, odd)
    assert out.select("line_id").exceptAll(accepted.select("line_id")).isEmpty() and out.count() == accepted.count()


# ---------------------------------------------------------------- alternatives

@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alternatives_equal_comparing_all(spark, request, folder):
    base = request.getfixturevalue(folder)
    latest = {r.request_id: r.available_size for r in state.latest_state(tables.listings(spark, base)).collect()}
    clean = lambda text: {re.sub("[^a-zA-Z0-9]", "", re.sub(r"\(.*?\)", "", re.sub(r"\s", "", t))) for t in (text or "").split(",")}
    enriched = duck(base, LISTINGS_ENRICHED_SQL).astype(object)
    enriched = enriched.where(enriched.notna(), None)
    rows = {(r["listing_id"], r["size"]): (r["size"] in clean(latest[r["request_id"]]), r["sales_amount"], r["retailer"],
                                           (r["category"], r["subcategory"], r["color_group"]))
            for r in enriched.to_dict("records") if r["request_id"] in latest}
    want = {}
    for (listing, size), (stocked, _, _, kind) in rows.items():
        if not stocked:
            offers = sorted((price, other, retailer) for (other, s), (has, price, retailer, k) in rows.items()
                            if s == size and has and price is not None and k == kind and k[0] is not None and other != listing)
            best = offers[0] if offers else (None, None, None)
            want[listing, size] = (len(offers), best[1], best[2], best[0])
    got = {(r.listing_id, r["size"]): (r.n_alternatives, r.alt_listing_id, r.alt_retailer, r.alt_price)
           for r in H.in_stock_alternatives(spark, base).collect()}
    assert got == want and any(n for n, *_ in got.values())


# ---------------------------------------------------------------- JSON drops


def test_json_catalog_of_nothing(spark, tmp_path):
    lines = spark.createDataFrame([(1, "f", 1, "no object")], "line_id long, file_name string, line_no int, value string")
    run = star.run_json_catalog(spark, lines, str(tmp_path / "run"))
    assert run.keyed.isEmpty() and len(run.csv_paths) == 4


def test_star_shuffles_whole_rows_once(spark, sf0001):
    """Only the numbering deals out size rows; the tables are projections of what it stored."""
    enriched = spark.createDataFrame([], star.catalog_star_build(spark, sf0001).schema).withColumn("listing_id", F.lit(1))
    plan = star.ST.row_grain_keys(enriched)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(_bucket") <= 2 and "hashpartitioning(row_key" not in plan
    stored = star.run_catalog_job(spark, tables.listings(spark, sf0001), tables.brand_aliases(spark, sf0001),
                                  star.new_output_dir(spark, "plan_test"), export_csv=False, audited=False)
    for table in stored.tables.values():
        assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
