"""JSON ingest, drop merge, approximate reports, sampling and skew-safe sequences."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfspark.operators.sequences import with_previous
from shelfspark.plans import state as S
from shelfspark.sources import tables


def _lines(base):
    return duckdb.connect().execute(
        f"SELECT line_id, file_name, line_no, value FROM '{base}/listing_json.parquet'").fetchall()


def _number(value, kind):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return kind(value) if kind is float or isinstance(value, int) else None
    if isinstance(value, str):
        try:
            return kind(value) if kind is float else int(value)
        except ValueError:
            return None
    return None


def _expected_record(obj):
    mrp = obj.get("mrp")
    if isinstance(mrp, bool):
        mrp = None
    elif isinstance(mrp, int):
        mrp = str(mrp)
    elif isinstance(mrp, float):
        mrp = repr(mrp)
    sizes = obj.get("total_sizes")
    if isinstance(sizes, list):
        sizes = ", ".join(sizes)
    ts = obj.get("scraped_at")
    ts = datetime.fromisoformat(ts.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None) \
        if isinstance(ts, str) else None
    return (obj.get("listing_id"), obj.get("retailer"), mrp, _number(obj.get("rating"), float),
            _number(obj.get("review_count"), int), sizes, ts)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_python_json(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    expected, rejected = {}, set()
    for line_id, _, _, value in _lines(base):
        try:
            obj = json.loads(value.strip(" \t\r"))
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            expected[line_id] = _expected_record(obj)
        else:
            rejected.add(line_id)
    accepted, quarantined = S.ingest_drop(spark, base, str(tmp_path / "ingest"))
    got = {r.line_id: (r.listing_id, r.retailer, r.mrp, r.rating, r.review_count, r.total_sizes,
                       r.scraped_at)
           for r in accepted.collect()}
    assert got.keys() == expected.keys()
    bad = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not bad, bad[:3]
    assert {r.line_id for r in quarantined.collect()} == rejected
    assert {r.reason for r in quarantined.collect()} <= {"malformed"}


def test_json_scan_keeps_corrupt_lines(spark, sf001):
    rows = S.json_scan(spark, sf001).collect()
    lines = [v for _, _, _, v in _lines(sf001) if v.strip()]
    assert len(rows) == len(lines)
    parsed = 0
    for v in lines:
        try:
            parsed += isinstance(json.loads(v), dict)
        except ValueError:
            pass
    assert sum(r._corrupt_record is None for r in rows) == parsed
    assert all(r.listing_id is None for r in rows if r._corrupt_record is not None)


def test_drop_upsert_rules_and_rerun(spark, sf001, tmp_path):
    state = S.store_latest_state(spark, tables.listings(spark, sf001), str(tmp_path / "v1"), "state_under_test")
    accepted, _ = S.ingest_drop(spark, sf001, str(tmp_path / "drop"))
    merged = S.upsert_drop(spark, state, accepted, str(tmp_path / "v2"), "state_under_test")
    assert spark.table("state_under_test").count() == merged.count()
    again = S.upsert_drop(spark, spark.table("state_under_test").drop("origin"), accepted, str(tmp_path / "v3"),
                          "state_under_test")
    cols = list(S.MERGED_COLUMNS) + ["origin"]
    first = sorted(merged.select(*cols).collect(), key=lambda r: r.listing_id)
    second = sorted(again.select(*cols).collect(), key=lambda r: r.listing_id)
    assert first == second

    cur = {r.listing_id: r.scraped_at for r in state.collect()}
    drops = {}
    for r in accepted.filter(F.col("listing_id").isNotNull() & F.col("scraped_at").isNotNull()).collect():
        best = drops.get(r.listing_id)
        if best is None or (r.scraped_at, r.line_id) > (best.scraped_at, best.line_id):
            drops[r.listing_id] = r
    assert {r.listing_id for r in first} == set(cur) | set(drops)
    for r in first:
        d = drops.get(r.listing_id)
        want_drop = d is not None and (r.listing_id not in cur or d.scraped_at >= cur[r.listing_id])
        assert r.origin == ("drop" if want_drop else "current")
        assert r.scraped_at == (d.scraped_at if want_drop else cur[r.listing_id])


def test_approx_distinct_sizes_within_tolerance(spark, sf001):
    got = {r.retailer: (r.approx_sizes, r.approx_listings) for r in S.approx_distinct_sizes(spark, sf001).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
      SELECT retailer, count(DISTINCT regexp_replace(regexp_replace(regexp_replace(t, '\\s+', '', 'g'),
        '\\(.*?\\)', '', 'g'), '[^a-zA-Z0-9]', '', 'g')), count(DISTINCT listing_id)
      FROM (SELECT retailer, listing_id, unnest(regexp_split_to_array(total_sizes, ',\\s*')) AS t
            FROM (SELECT DISTINCT * FROM '{sf001}/listings.parquet'))
      GROUP BY retailer""").fetchall()
    assert len(got) == len(exact)
    for retailer, sizes, listings in exact:
        for est, true in zip(got[retailer], (sizes, listings)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_approx_price_quantiles_rank_error(spark, sf001):
    got = {r.category: r for r in S.approx_price_quantiles(spark, sf001).collect()}
    prices = {}
    for r in (S.T.with_category(S.distinct_listings(spark, sf001, ("product_name", "category", "mrp")))
              .select("category", S.plain_number(F.col("mrp")).alias("p")).filter("p IS NOT NULL").collect()):
        prices.setdefault(r.category, []).append(r.p)
    assert got.keys() == prices.keys()
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert got[cat].n_priced == n
        for q, est in ((0.25, got[cat].p25), (0.5, got[cat].p50), (0.75, got[cat].p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_stratified_sample_rates(spark, sf001):
    sample = S.stratified_listing_sample(spark, sf001, fraction=0.2)
    again = S.stratified_listing_sample(spark, sf001, fraction=0.2)
    assert sorted(sample.collect()) == sorted(again.collect())
    state = S.latest_state(tables.listings(spark, sf001)).filter("retailer IS NOT NULL")
    n_by = {r.retailer: r["count"] for r in state.groupBy("retailer").count().collect()}
    k_by = {r.retailer: r["count"] for r in sample.groupBy("retailer").count().collect()}
    for retailer, n in n_by.items():
        k = k_by.get(retailer, 0)
        assert abs(k - 0.2 * n) <= 3 * math.sqrt(n * 0.2 * 0.8) + 1


def test_with_previous_on_a_hot_key(spark):
    # One key holds most rows; the sliced computation must equal a plain lag per key.
    rows = [(0 if i % 4 else i % 7, i, (i * 37) % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = {(r.k, r.t): r.prev_v for r in with_previous(df, "k", ("t",), ("v",), partitions=9).collect()}
    want = {}
    last = {}
    for k, t, v in sorted(rows):
        want[(k, t)] = last.get(k)
        last[k] = v
    assert got == want


def test_merge_keeps_every_state_column(spark, sf001, tmp_path):
    state = S.store_latest_state(spark, tables.listings(spark, sf001), str(tmp_path / "v1"))
    accepted, _ = S.ingest_drop(spark, sf001, str(tmp_path / "drop"))
    merged = S.upsert_drop(spark, state, accepted, str(tmp_path / "v2"))
    assert merged.columns[:len(state.columns)] == state.columns
    kept = merged.filter("origin = 'current'").select(*state.columns)
    assert kept.count() and kept.exceptAll(state).isEmpty()


def test_corrupt_lines_can_be_counted(spark, sf001):
    assert S.json_scan(spark, sf001).filter("_corrupt_record is not null").count() > 0


def test_brand_price_levels(spark, sf0001):
    rows = [("a", "Bras", 10.0), ("a", "Bras", 20.0), ("b", "Bras", 40.0), (None, "Bras", 50.0), ("b", "Bras", None),
            ("a", None, 5.0), ("c", "Free", 0.0)]
    levels = S.brand_price_levels(spark.createDataFrame(rows, "brand_name string, category string, price double"))
    assert {tuple(r) for r in levels.collect()} == {
        ("a", "Bras", 2, 15.0, 30.0, 0.5), ("b", "Bras", 1, 40.0, 30.0, 40 / 30), ("a", None, 1, 5.0, 5.0, 1.0),
        ("c", "Free", 1, 0.0, 0.0, None)}
    whole = {r.category: r.median_price for r in S.category_price_summary(spark, sf0001).collect()}
    found = S.brand_price_index(spark, sf0001).collect()
    assert found and all(r.category_median == whole[r.category] for r in found)
