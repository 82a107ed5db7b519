"""Hand-derived operator cases and one end-to-end golden case, under ANSI on and off."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import availability as A
from shelfspark.operators import sizes as Z
from shelfspark.operators import taxonomy as T
from shelfspark.operators.quality import dedup_audit, null_profile
from shelfspark.plans import star as P


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


# raw token -> (size, size_number, size_letter, outcome); outcome is the group, "non-band" or "unknown".
SIZES = [
    ("30A", "30A", 30, "A", "Small"), ("31B", "31B", 31, "B", "Small"), ("32D/DD", "32DDD", 32, "DDD", "Small"),
    ("33B", "33B", 33, "B", "unknown"), ("34 B", "34B", 34, "B", "Medium"), ("34B (S)", "34B", 34, "B", "Medium"),
    ("36DD", "36DD", 36, "DD", "Medium"), ("37C", "37C", 37, "C", "unknown"), ("38C", "38C", 38, "C", "Large"),
    ("40Plus", "40Plus", 40, "Plus", "Large"), ("41Plus", "41Plus", 41, "Plus", "Extra Large"),
    ("42D", "42D", 42, "D", "Extra Large"), ("46G", "46G", 46, "G", "Extra Large"),
    ("48H", "48H", 48, "H", "Extra Large"), ("48h", "48h", 48, "h", "unknown"), ("48G", "48G", 48, "G", "unknown"),
    ("28A", "28A", 28, "A", "unknown"), ("XL", "XL", None, "XL", "non-band"),
    ("One Size", "OneSize", None, "OneSize", "non-band"), ("7", "7", 7, "", "non-band"),
    ("6/8", "68", 68, "", "non-band"), ("1", "1", 1, "", "Small"), ("4", "4", 4, "", "Small"),
    ("10", "10", 10, "", "Medium"), ("13", "13", 13, "", "Medium"), ("14", "14", 14, "", "Medium"),
    ("16", "16", 16, "", "unknown"), ("22 Plus", "22Plus", 22, "Plus", "Extra Large"),
    ("32Plus", "32Plus", 32, "Plus", "Small"), ("1X", "1X", 1, "X", "Extra Large"),
    ("2x-Apparel", "2xApparel", 2, "xApparel", "Extra Large"), ("3X Plus", "3XPlus", 3, "XPlus", "Extra Large"),
    ("4X", "4X", 4, "X", "unknown"), ("Women's X-Large", "WomensXLarge", None, "WomensXLarge", "non-band"),
    ("Women's X-Large 16", "WomensXLarge16", 16, "", "Extra Large"), ("(none)", "", None, "", "unknown"),
    ("12345678901", "12345678901", None, "", "unknown"),
]


def test_size_tokens(spark, ansi):
    # The tokens go in as an array, so commas inside them cannot split them.
    df = spark.createDataFrame([("r1", [s[0] for s in SIZES], [])],
                               "request_id string, offered_sizes array<string>, available_sizes array<string>")
    rows = {r.raw_token: r for r in Z.explode_size_entries(df).collect()}
    kept = {r.raw_token for r in Z.keep_band_sizes(Z.explode_size_entries(df)).collect()}
    for raw, size, number, letter, outcome in SIZES:
        r = rows[raw]
        assert (r.size, r.size_number, r.size_letter) == (size, number, letter), raw
        if outcome == "non-band":
            assert r._non_band and raw not in kept, raw
        elif outcome == "unknown":
            assert r.size_group == "Unknown" and raw not in kept, raw
        else:
            assert r.size_group == outcome and raw in kept, raw


NAMES = [
    ("Lace Demi Bra", "Bras"), ("Triangle Bralette", "Bras"), ("Sports Bra", "Bras"), ("Plunge Teddy", "Bras"),
    ("Push-Up Balconette", "Bras"), ("Wireless Bra", "Bras"), ("Bandeau", "Tops"), ("Bikini Panty", "Panties"),
    ("High Cut Briefs", "Panties"), ("Bikini Top", "Bikinis"), ("V Kini", "Bikinis"),
    ("Camisole", "Sleepwear and Lingerie"), ("T-Shirt", "Tops Sport"), ("Two Bras", "Other"),
    ("Push Up Set", "Other"), ("Bracelet", "Other"), (None, None),
]


def test_categories(spark, ansi):
    df = spark.createDataFrame([(n, None) for n, _ in NAMES], "product_name string, category string")
    got = {r.product_name: r.category for r in T.with_category(df).collect()}
    assert got == dict(NAMES)
    kept = spark.createDataFrame([("Thong", "Bralette")], "product_name string, category string")
    assert T.with_category(kept).first().category == "Bralette"


DESCRIPTIONS = [
    ("lace and seamless", "Seamless"), ("cotton with lace trim", "Lace"), ("MESH panel", "Mesh"),
    ("crochet edge", "Crochet"), ("fine embroidery", "Embroidered"), ("ruched back", "Ruched"),
    ("high waist fit", "High-Waist"), ("low-rise fit", "Low-Rise"), ("mid rise fit", "Mid-Rise"),
    ("padded, adjustable straps", "Adjustable"), ("push up cups", "Push-Up"), ("padded cups", "Padded"),
    ("unlined cups", "Unlined"), ("wireless support", "Wireless"), ("spandex and nylon", "Nylon"),
    ("cotton/spandex", "Spandex"), ("100% cotton", "Cotton"), ("satin bow", "Satin"),
    ("elastane, polyamide", "Polyamide"), ("5% elastane", "Elastane"), ("free necklace", None), ("", None),
    (None, None),
]


def test_subcategories(spark, ansi):
    df = spark.createDataFrame([("Plain Thing", d, None) for d, _ in DESCRIPTIONS],
                               "product_name string, description string, subcategory string")
    got = {r.description: r.subcategory for r in T.with_subcategory(df).collect()}
    assert got == dict(DESCRIPTIONS)
    rule_order = spark.createDataFrame([("Lace Bra", "seamless", None)],
                                       "product_name string, description string, subcategory string")
    assert T.with_subcategory(rule_order).first().subcategory == "Seamless"


COLORS = [
    ("Candy Apple", "red"), ("Heathered Grey", "red"), ("Black/Red", "red"), ("NAVY", "blue"),
    ("Teal Blue", "blue"), ("Olive", "green"), ("Rose Gold", "yellow"), ("Fuchsia", "pink"), ("Plum", "purple"),
    ("Coral", "orange"), ("Taupe", "brown"), ("Charcoal Grey", "black"), ("Ivory", "white"), ("Silver", "grey"),
    ("Multi Stripe", "multi"), ("Gray", "unknown"), ("Nude", "unknown"), ("", "unknown"), (None, "unknown"),
]


def test_colors(spark, ansi):
    df = spark.createDataFrame([(c,) for c, _ in COLORS], "color string")
    got = {r.color: r.color_group for r in T.with_color_group(df).collect()}
    assert got == dict(COLORS)


def test_brands(spark, ansi):
    # Dictionary entries and spellings made up for the test.
    aliases = spark.createDataFrame(
        [("calvin-klein", "Calvin Klein", ""), ("victoria's secret pink", "Victoria's Secret", "Pink")],
        "alias_key string, brand_name string, sub_brand_name string")
    df = spark.createDataFrame([(" CALVIN-KLEIN ",), ("Victoria's Secret Pink",), ("Topshop",), ("Acme Co",),
                                (None,), ("\tcalvin-klein",)], "brand_name string")
    ordered = df.withColumn("i", F.monotonically_increasing_id())
    got = [(r.brand_name, r.sub_brand_name) for r in T.with_canonical_brand(ordered, aliases).orderBy("i").collect()]
    assert got == [("Calvin Klein", ""), ("Victoria's Secret", "Pink"), ("topshop", ""), ("acme co", ""),
                   (None, ""), ("\tcalvin-klein", "")]


AVAILABILITY = [
    (8, 1, 0.13, "Sanction"), (7, 2, 0.29, "Sanction"), (27, 8, 0.30, "Warning"), (10, 3, 0.30, "Warning"),
    (100, 49, 0.49, "Warning"), (101, 50, 0.50, "OK"), (2, 1, 0.50, "OK"), (40, 23, 0.58, "OK"),
    (2, 3, 1.50, "OK"),
]


def test_availability_grades(spark, ansi):
    rows = [(["42D"] * n, ["x"] * m) for n, m, _, _ in AVAILABILITY]
    df = spark.createDataFrame(rows, "offered_sizes array<string>, available_sizes array<string>")
    df = A.with_availability(A.with_list_counts(df)).withColumn("size_group", F.lit("Extra Large"))
    got = A.with_segment_sanction(df).collect()
    for r, (n, m, ratio, status) in zip(sorted(got, key=lambda r: (r.total_offered_items, r.available_items)),
                                        sorted(AVAILABILITY)):
        assert (r.total_offered_items, r.available_items) == (n, m)
        assert r.availability_percentage == ratio and r.status == status
        assert r.Warning_Sanction == ("" if status == "OK" else status)


def test_list_edges(spark, ansi):
    df = spark.createDataFrame([("a, b,c", ""), ("a,", None), ("", "x"), (None, "34b")],
                               "total_sizes string, available_size string")
    rows = Z.with_size_lists(df).collect()
    assert [r.offered_sizes for r in rows] == [["a", "b", "c"], ["a", ""], [""], None]
    counts = A.with_list_counts(Z.with_size_lists(df)).collect()
    assert [r.available_items for r in counts] == [1, 0, 1, 1]
    avail = spark.createDataFrame([(["34B"], ["34b"])], "offered_sizes array<string>, available_sizes array<string>")
    assert Z.explode_size_entries(avail).first().is_available == 0
    joined = Z.with_size_lists(df).select(F.concat_ws(",", "offered_sizes").alias("j")).collect()
    assert [r.j for r in joined] == ["a,b,c", "a,", "", ""]


def test_review_counts_and_prices(spark, ansi):
    df = spark.createDataFrame([(1000000, "36.00"), (1000001, "$36.00"), (-5, " 36 "), (None, None)],
                               "review_count long, mrp string")
    got = [(r.review_count, r.sales_amount) for r in T.with_sales_amount(T.with_review_count(df)).collect()]
    assert got == [(1000000.0, 36.0), (None, None), (-5.0, 36.0), (None, None)]


def test_excluded_sizes(spark, ansi):
    df = spark.createDataFrame([("Bras", "10"), ("Bralette", "4"), (None, "12"), ("Bras", "13"),
                                ("Panties", "10"), (None, "38D"), ("bras", "10")], "category string, size string")
    kept = {(r.category, r.size) for r in Z.exclude_category_sizes(df).collect()}
    assert kept == {("Bras", "13"), ("Panties", "10"), (None, "38D"), ("bras", "10")}


# The golden listings below are made up for the test.
GOLDEN = [
    {"listing_id": 1, "brand_name": "Calvin-Klein", "product_name": "Lace Demi Bra",
     "description": "adjustable straps", "color": "Navy", "retailer": "A", "total_sizes": "32A, 34B, 42D, XL",
     "available_size": "32A", "mrp": 40.0, "rating": 4.5, "review_count": 12},
    {"listing_id": 1, "brand_name": "Calvin-Klein", "product_name": "Lace Demi Bra",
     "description": "adjustable straps", "color": "Navy", "retailer": "A", "total_sizes": "32A, 34B, 42D, XL",
     "available_size": "32A", "mrp": 40.0, "rating": 4.5, "review_count": 12},
    {"listing_id": 2, "brand_name": "aerie", "product_name": "Wireless Bra", "description": "adjustable straps",
     "color": "Rose Gold", "retailer": "B", "total_sizes": "36C (M), 44DD, 10", "available_size": "36C (M)",
     "mrp": 30.0, "rating": 4.0, "review_count": 3},
    {"listing_id": 3, "brand_name": "Acme", "product_name": "Cotton Thong", "description": None, "color": None,
     "retailer": "A", "total_sizes": "4, 7, 10", "available_size": "4,10", "mrp": 9.5, "rating": 3.5,
     "review_count": 2000000},
    {"listing_id": 4, "brand_name": "wacoal", "product_name": None, "description": "plain", "color": "Black",
     "retailer": "B", "total_sizes": "38D, 12", "available_size": "", "mrp": 55.0, "rating": 5.0,
     "review_count": 0},
    {"listing_id": 5, "brand_name": "aeo", "product_name": "Bandeau", "description": "plain", "color": "White",
     "retailer": "B", "total_sizes": None, "available_size": None, "mrp": 15.0, "rating": 2.0, "review_count": 1},
]

GOLDEN_ROWS = {
    (1, "32A"): ("Small", 1, 0.25, "Sanction", "", "Calvin Klein", "Bras", "Lace", "blue", 12.0),
    (1, "34B"): ("Medium", 0, 0.25, "Sanction", "", "Calvin Klein", "Bras", "Lace", "blue", 12.0),
    (1, "42D"): ("Extra Large", 0, 0.25, "Sanction", "Sanction", "Calvin Klein", "Bras", "Lace", "blue", 12.0),
    (2, "36C"): ("Medium", 0, 0.33, "Warning", "", "American Eagle", "Bras", "Adjustable", "yellow", 3.0),
    (2, "44DD"): ("Extra Large", 0, 0.33, "Warning", "Warning", "American Eagle", "Bras", "Adjustable", "yellow",
                  3.0),
    (3, "4"): ("Small", 1, 0.67, "OK", "", "acme", "Panties", "Cotton", "unknown", None),
    (3, "10"): ("Medium", 1, 0.67, "OK", "", "acme", "Panties", "Cotton", "unknown", None),
    (4, "38D"): ("Large", 0, 0.50, "OK", "", "Wacoal", None, None, "black", 0.0),
}


def test_golden_job(spark, ansi, tmp_path):
    src = tmp_path / "listings.json"
    src.write_text("\n".join(json.dumps(r) for r in GOLDEN) + "\n")
    listings = spark.read.json(str(src))
    aliases = spark.createDataFrame(
        [("calvin-klein", "Calvin Klein", ""), ("aerie", "American Eagle", "Aerie"), ("wacoal", "Wacoal", ""),
         ("aeo", "American Eagle", "Aeo")], "alias_key string, brand_name string, sub_brand_name string")
    run = P.run_catalog_job(spark, listings, aliases, str(tmp_path / "out"))

    rows = run.keyed.collect()
    got = {(r.listing_id, r.size): (r.size_group, r.is_available, r.availability_percentage, r.status,
                                    r.Warning_Sanction, r.brand_name, r.category, r.subcategory, r.color_group,
                                    r.review_count) for r in rows}
    assert got == GOLDEN_ROWS
    assert sorted(r.row_key for r in rows) == list(range(1, 9))

    profile = run.profile.first().asDict()
    assert {k for k, v in profile.items() if v} == {"product_name", "description", "color", "total_sizes",
                                                    "available_size"}
    assert all(v in (0, 1) for v in profile.values())
    audit = run.audit.first()
    assert (audit.n_before, audit.n_after, audit.n_removed) == (6, 5, 1)
    assert {name: t.count() for name, t in run.tables.items()} == {
        "dim_product": 8, "dim_retailer": 8, "dim_size": 8, "fact_product_sales": 8}

    mix = {r.size_group: r.pct for r in P.size_mix_report(run.tables).collect()}
    assert mix == {"Small": 25.0, "Medium": 37.5, "Large": 12.5, "Extra Large": 25.0}
    sanctions = {r.retailer: (r.n_sanctions, r.n_warnings) for r in P.retailer_sanctions_report(run.tables).collect()}
    assert sanctions == {"A": (1, 0), "B": (0, 1)}
    share = {r.subcategory: r.pct for r in P.bra_feature_share_report(run.tables).collect()}
    assert share == {"Lace": 60.0, "Adjustable": 40.0}

    keyed, dims = P.ST.entity_grain_keys(run.enriched)
    assert {name: d.count() for name, d in dims.items()} == {"dim_product": 5, "dim_retailer": 2, "dim_size": 8}
    assert keyed.count() == 8


def test_quality_on_empty_input(spark, ansi):
    df = spark.createDataFrame([], "a string, b long")
    assert null_profile(df).first().asDict() == {"a": 0, "b": 0}
    assert tuple(dedup_audit(df).first()) == (0, 0, 0)


def test_clean_available_option(spark, ansi):
    df = spark.createDataFrame([("34B (S), 36C", "34B (S), , 36c"), ("34B", None)],
                               "total_sizes string, available_size string")
    raw = Z.explode_size_entries(Z.with_size_lists(df)).collect()
    clean = Z.explode_size_entries(Z.with_size_lists(df, clean_available=True)).collect()
    assert [r.is_available for r in raw] == [0, 0, 0]
    assert [r.is_available for r in clean] == [1, 0, 0]
    counts = A.with_list_counts(Z.with_size_lists(df, clean_available=True)).collect()
    assert [r.available_items for r in counts] == [2, 0]


def test_missing_required_columns_are_named_together(spark):
    from shelfspark.operators.enrich import listing_level

    df = spark.createDataFrame([(1, "a")], "listing_id long, retailer string")
    aliases = spark.createDataFrame([], "alias_key string, brand_name string, sub_brand_name string")
    with pytest.raises(ValueError, match="brand_name.*product_name.*review_count"):
        listing_level(df, aliases)


@pytest.mark.parametrize("sizes, missing", [("28D, 32D", [30]), ("44D, 48D", [46]), ("50D, 52D", None)])
def test_size_run_gaps_cover_all_bands(spark, sizes, missing):
    rows = spark.createDataFrame([(1, sizes, sizes)], "listing_id long, total_sizes string, available_size string")
    entries = Z.with_size_lists(rows).withColumn("_entries", Z.size_entries()).select("listing_id", "_entries")
    got = [r.missing_bands for r in Z.size_run_gaps(entries).collect()]
    assert got == ([missing] if missing else [])
