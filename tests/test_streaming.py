"""Streaming jobs equal their batch counterparts, across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfspark.operators.enrich import enrich_listings
from shelfspark.sources import tables
from shelfspark.streaming import jobs
from tests.compare import spark_rows


def _two_drops(listings, landing):
    # Copies of some rows go into the second drop too, so the restart must drop them.
    first = listings.filter(F.col("listing_id") % 2 == 0)
    second = listings.filter(F.col("listing_id") % 2 == 1).unionByName(first.limit(25))
    return [lambda: first.repartition(3).write.mode("append").parquet(landing),
            lambda: second.repartition(3).write.mode("append").parquet(landing)]


def test_enrichment_stream_equals_batch(spark, sf0001, tmp_path):
    listings = tables.listings(spark, sf0001)
    aliases = tables.brand_aliases(spark, sf0001)
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    for land in _two_drops(listings, landing):
        land()
        jobs.run_enrichment(jobs.listing_stream(spark, landing, listings.schema, 1), aliases, out, ckpt)
    got = spark.read.parquet(out).select(*jobs.ENRICHED_STREAM_COLUMNS)
    want = enrich_listings(listings, aliases, extra_columns=("scraped_at",)).select(*jobs.ENRICHED_STREAM_COLUMNS)
    assert sorted(spark_rows(got), key=str) == sorted(spark_rows(want), key=str)


def test_latest_status_stream_keeps_newest_fetch(spark, sf0001, tmp_path):
    listings = tables.listings(spark, sf0001)
    landing, table, ckpt = (str(tmp_path / p) for p in ("landing", "table", "ckpt"))
    # Newest fetches arrive first, older ones after the restart: they must not replace the state.
    newest = listings.orderBy(F.desc("scraped_at")).limit(150)
    rest = listings.exceptAll(newest)
    for part in (newest, rest):
        part.repartition(2).write.mode("append").parquet(landing)
        jobs.run_latest_status(jobs.listing_stream(spark, landing, listings.schema, 1), table, ckpt, buckets=4)
    got = {r.listing_id: r.request_id for r in jobs.latest_status_table(spark, table).collect()}
    want = {}
    for r in listings.collect():
        key = (r.scraped_at, r.loaded_at, r.request_id)
        if r.listing_id not in want or key > want[r.listing_id]:
            want[r.listing_id] = key
    assert got == {k: v[2] for k, v in want.items()}
    assert os.path.isdir(table)


def test_upsert_replay_is_idempotent(spark, tmp_path):
    from shelfspark.streaming.upsert import batch_staging, read_table, upsert_into

    table, root = str(tmp_path / "table"), str(tmp_path / "ckpt")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    second = spark.createDataFrame([(2, "B"), (4, "d")], "k long, v string")
    upsert_into(first, table, batch_staging(root, 0), ["k"], buckets=2)
    upsert_into(second, table, batch_staging(root, 1), ["k"], buckets=2)
    once = sorted(read_table(spark, table).collect())
    upsert_into(second, table, batch_staging(root, 1), ["k"], buckets=2)
    assert sorted(read_table(spark, table).collect()) == once
    assert [(r.k, r.v) for r in once] == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    with pytest.raises(ValueError):
        upsert_into(second, table, batch_staging(root, 2), ["k"], buckets=3)


def test_first_upsert_writes_the_table_once(spark, tmp_path):
    from shelfspark.streaming.upsert import read_table, upsert_into

    upsert_into(spark.range(50), str(tmp_path / "table"), str(tmp_path / "staging"), ["id"], buckets=3)
    assert os.listdir(tmp_path / "staging") == ["batch"] and read_table(spark, str(tmp_path / "table")).count() == 50
