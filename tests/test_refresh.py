"""Refreshing the star of listings: old keys stay, new ones follow, and a rerun changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfspark.plans import refresh as R
from shelfspark.plans import state
from shelfspark.plans.duckdb_sql import LISTINGS_ENRICHED_SQL
from shelfspark.sources import tables
from tests.compare import assert_same_rows, duck


def contents(star):
    return {name: sorted(map(str, star.dimension(name).collect())) for name, *_ in R.DIMENSIONS} | {
        "fact": sorted(map(str, star.all_listings().collect()))}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_refreshed_star(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    aliases = tables.brand_aliases(spark, base)
    states = state.latest_state(tables.listings(spark, base), R.STATE_COLUMNS)
    star = R.build_listing_star(states, aliases, str(tmp_path / "star"))
    first = {name: {tuple(r[c] for c in entity): r[key] for r in star.dimension(name).collect()} for name, entity, key in R.DIMENSIONS}

    accepted = state.listing_json_ingest(spark, base).cache()
    star.refresh(accepted.limit(0))
    assert {name: len(first[name]) for name in first} == {name: star.dimension(name).count() for name in first}
    star.refresh(accepted)
    once = contents(star)
    star.refresh(accepted)
    assert contents(star) == once

    for name, entity, key in R.DIMENSIONS:
        rows = star.dimension(name).collect()
        now = {tuple(r[c] for c in entity): r[key] for r in rows}
        assert first[name].items() <= now.items() and len(now) == len(rows)
        assert sorted(now.values()) == list(range(1, len(rows) + 1))
        assert all(r.is_new == (tuple(r[c] for c in entity) not in first[name]) for r in rows)

    # The rows are those of the merged state, enriched independently.
    merged = state.listing_drop_upsert(spark, base)
    frame = merged.withColumn("request_id", F.col("listing_id").cast("string")).toPandas()
    frame.drop(columns="origin").to_parquet(tmp_path / "listings.parquet")
    aliases.toPandas().to_parquet(tmp_path / "brand_aliases.parquet")
    want = duck(str(tmp_path), LISTINGS_ENRICHED_SQL).merge(frame[["listing_id", "origin"]], on="listing_id")
    got = star.joined().select(*R.REFRESHED_COLUMNS)
    assert_same_rows(got, want, [c for c in R.REFRESHED_COLUMNS if c in want.columns])
    assert not got.filter("origin = 'drop'").isEmpty()
