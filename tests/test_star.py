"""Star schema: key laws, join laws, reports and the CSV round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfspark.operators import enrich
from shelfspark.operators.keys import dense_keys
from shelfspark.plans import duckdb_sql as Q
from shelfspark.plans import star as P
from shelfspark.sources import csv_star, tables
from tests.compare import assert_same_rows, duck


def test_dense_keys_are_a_repeatable_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"), F.lit("x").alias("v"))
    one = dense_keys(df.repartition(1), ["k"], "key", rows_per_bucket=700)
    many = dense_keys(df.repartition(13), ["k"], "key", rows_per_bucket=700)
    a = {r.k: r.key for r in one.collect()}
    b = {r.k: r.key for r in many.collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))


def test_dense_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert dense_keys(df, ["k"], "key").count() == 0


def test_row_grain_star(spark, sf001):
    run = P._run(spark, sf001, audited=True)
    keyed = run.keyed
    n = keyed.count()
    assert n == run.enriched.count()
    stats = keyed.agg(F.min("row_key"), F.max("row_key"), F.countDistinct("row_key")).first()
    assert tuple(stats) == (1, n, n)
    assert keyed.filter((F.col("sales_id") != F.col("product_id")) | (F.col("product_id") != F.col("retailer_id"))
                        | (F.col("retailer_id") != F.col("size_id"))).count() == 0
    star = run.tables
    fact = star["fact_product_sales"]
    for dim, key in (("dim_product", "product_id"), ("dim_retailer", "retailer_id"), ("dim_size", "size_id")):
        assert star[dim].select(key).distinct().count() == star[dim].count() == n
        assert fact.join(star[dim], key).count() == n
    report = spark.createDataFrame(
        [(r.table_name, r.n_written, r.n_read, r.n_mismatch)
         for r in P.roundtrip_report(spark, star, run.csv_paths).collect()],
        "t string, w long, r long, m long")
    assert report.filter((F.col("w") != F.col("r")) | (F.col("m") != 0)).count() == 0
    audit = run.audit.first()
    assert audit.n_before == tables.listings(spark, sf001).count()
    assert audit.n_before - audit.n_after == audit.n_removed


def test_keys_do_not_depend_on_file_order(spark, sf0001, tmp_path):
    listings = tables.listings(spark, sf0001)
    aliases = tables.brand_aliases(spark, sf0001)
    shuffled = listings.orderBy(F.rand(7)).repartition(5)
    a = P.run_catalog_job(spark, listings, aliases, str(tmp_path / "a"), export_csv=False).keyed
    b = P.run_catalog_job(spark, shuffled, aliases, str(tmp_path / "b"), export_csv=False).keyed
    cols = ["request_id", "size_pos", "row_key"]
    assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())


def test_entity_grain_laws(spark, sf001):
    rows = P.catalog_entity_star(spark, sf001)
    n = rows.count()
    assert rows.select("sales_id").distinct().count() == n
    assert rows.agg(F.min("sales_id"), F.max("sales_id")).first() == (1, n)
    for key, cols in (("product_id", P.ST.PRODUCT_ENTITY), ("retailer_id", P.ST.RETAILER_ENTITY),
                      ("size_id", P.ST.SIZE_ENTITY)):
        per_key = rows.groupBy(key).agg(F.count_distinct(F.struct(*cols)).alias("n"))
        assert per_key.filter(F.col("n") != 1).count() == 0
        tuples = rows.select(*cols).distinct().count()
        assert rows.select(key).distinct().count() == tuples
        assert rows.agg(F.max(key)).first()[0] == tuples


def test_reports_match_duckdb(spark, sf001):
    star = P._run(spark, sf001, export_csv=False).tables
    assert_same_rows(P.size_mix_report(star), duck(sf001, Q.SIZE_MIX_SQL))
    assert_same_rows(P.retailer_sanctions_report(star), duck(sf001, Q.RETAILER_SANCTIONS_SQL))
    assert_same_rows(P.bra_feature_share_report(star), duck(sf001, Q.BRA_FEATURE_SHARE_SQL))


def test_reports_match_duckdb_on_odd_rows(spark, odd):
    star = P._run(spark, odd, export_csv=False).tables
    assert_same_rows(P.size_mix_report(star), duck(odd, Q.SIZE_MIX_SQL))
    assert_same_rows(P.retailer_sanctions_report(star), duck(odd, Q.RETAILER_SANCTIONS_SQL))
    assert_same_rows(P.bra_feature_share_report(star), duck(odd, Q.BRA_FEATURE_SHARE_SQL))


def test_empty_input_gives_empty_outputs(spark, sf0001, tmp_path):
    listings = tables.listings(spark, sf0001).limit(0)
    run = P.run_catalog_job(spark, listings, tables.brand_aliases(spark, sf0001), str(tmp_path / "out"))
    assert run.keyed.count() == 0
    assert all(t.count() == 0 for t in run.tables.values())
    assert tuple(run.audit.first()) == (0, 0, 0)
    assert set(run.profile.first().asDict().values()) == {0}
    for name, path in run.csv_paths.items():
        back = spark.read.schema(run.tables[name].schema).option("header", True).csv(path)
        assert back.count() == 0


def test_csv_keeps_line_breaks_tabs_and_quotes(spark, tmp_path):
    # Made-up product names with everything that can break a CSV line.
    names = ['Lace\nBra', '\tBra\t', 'The "Best", Bra', 'back\\slash', 'a\\"b', ' x ']
    table = spark.createDataFrame(enumerate(names), "product_key long, product_name string").coalesce(1)
    for _ in range(2):  # an existing folder is replaced
        paths = csv_star.write_csv_tables({"dim_product": table}, str(tmp_path))
    back = csv_star.read_csv_table(spark, paths["dim_product"], table.schema)
    assert sorted(map(tuple, back.collect())) == list(enumerate(names))
    assert [r.n_mismatch for r in csv_star.roundtrip_report(spark, {"dim_product": table}, paths).collect()] == [0]
    header = spark.read.text(paths["dim_product"]).first()[0]
    assert header == "product_key,product_name"


def _above_generate(df) -> str:
    """The part of the plan that runs on size rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan
    return plan[:plan.index("Generate")]


def test_sizes_are_numbered_before_they_become_rows(spark, sf0001, tmp_path):
    level = enrich.listing_level(tables.listings(spark, sf0001), tables.brand_aliases(spark, sf0001))
    stored = tables.write_parquet(enrich.with_kept_sizes(level), str(tmp_path / "level"))
    rows = enrich.numbered_size_level(enrich.numbered_sizes(stored, listings_per_bucket=40))
    assert "Exchange" not in _above_generate(rows)
    got = rows.collect()
    assert sorted(r.row_key for r in got) == list(range(1, len(got) + 1))
    want = enrich.size_level(level)
    assert rows.drop("row_key").exceptAll(want).isEmpty() and want.count() == len(got) > 0


def test_wide_listing_rows_are_numbered_in_small_groups(spark):
    sizes = F.array_repeat(F.lit("M"), F.pmod("id", F.lit(3)).cast("int"))
    rows = spark.range(30_000).select(F.col("id").cast("string").alias("request_id"), sizes.alias("_sizes"))
    numbered = enrich.numbered_sizes(rows)
    # 20,000 of the rows have sizes.
    assert "42), 2)" in numbered._jdf.queryExecution().optimizedPlan().toString()
    taken = sorted((r._first, len(r._sizes)) for r in numbered.collect())
    assert len(taken) == 20_000 and taken[0][0] == 1
    assert all(first + n == following for (first, n), (following, _) in zip(taken, taken[1:]))


def test_report_joins_take_as_many_tasks_as_the_rows_need(spark):
    keyed = spark.range(1_000_000).select(F.col("id").alias("retailer_id"), F.lit("Warning").alias("Warning_Sanction"),
                                          F.col("id").alias("product_id"), F.lit("A").alias("retailer"))
    star = {"fact_product_sales": keyed.drop("retailer"), "dim_retailer": keyed.select("retailer", "retailer_id")}
    report = P.retailer_sanctions_report(P.dealt_by_key(star, "dim_retailer", "retailer_id"))
    assert report._jdf.queryExecution().executedPlan().toString().count(", 5), REPARTITION_BY_NUM") == 2
    assert [tuple(r) for r in report.collect()] == [("A", 0, 1_000_000)]


def test_only_sizes_are_looked_up_for_size_rows(spark, sf0001, tmp_path):
    level = enrich.listing_level(tables.listings(spark, sf0001), tables.brand_aliases(spark, sf0001))
    stored = tables.write_parquet(enrich.with_kept_sizes(level), str(tmp_path / "level"))
    rows = P.ST.listing_entity_keys(stored, lambda df, name: tables.write_parquet(df, str(tmp_path / name)))
    assert _above_generate(rows).count("Join") == 1
    for name, cols, key in (("dim_product", P.ST.PRODUCT_ENTITY, "product_id"), ("dim_retailer", P.ST.RETAILER_ENTITY, "retailer_id")):
        found = rows.select(*cols, key).distinct()
        stored_dim = spark.read.parquet(str(tmp_path / name)).select(*cols, key)
        assert found.exceptAll(stored_dim).isEmpty() and found.count() == stored_dim.count()


def test_equal_rows_are_compared_without_a_shuffle_of_rows(spark, monkeypatch):
    rows = [(1, None, "a"), (1, None, "a"), (1, "a", None), (2, "b", "c"), (None, None, None)]
    table = lambda r: spark.createDataFrame(r, "k long, v string, w string")
    assert csv_star.n_unmatched(table(rows[:4]), table([*rows[1:], (3, "x", "y")])) == (4, 5, 1)
    assert csv_star.n_unmatched(table([(1, "a", None)]), table([(1, None, "a")])) == (1, 1, 1)
    monkeypatch.setattr(type(table(rows)), "exceptAll", None)
    assert csv_star.n_unmatched(table(rows), table(rows[::-1])) == (5, 5, 0)
