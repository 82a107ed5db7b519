"""Product matching, alias proposals, learned categories and clusters."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import taxonomy as T
from shelfspark.operators.learning import category_model, predict_category
from shelfspark.operators.matching import propose_aliases
from shelfspark.plans import discovery as D
from shelfspark.plans.state import latest_state
from shelfspark.sources import tables


def _key(name, brand):
    text = name.lower()
    if brand:
        text = text.replace(brand.lower(), "")
    words = [re.sub(r"[^\w]|_", "", w) for w in re.split(r"\s+", text)]
    return " ".join(sorted(w for w in words if w))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_groups_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r.listing_id: (r.group_id, r.n_retailers) for r in D.cross_retailer_product_match(spark, base).collect()}
    state = latest_state(tables.listings(spark, base)).select("listing_id", "retailer", "brand_name",
                                                               "product_name", "color")
    state = T.with_color_group(T.with_canonical_brand(state, tables.brand_aliases(spark, base)))
    groups = defaultdict(list)
    for r in state.collect():
        if r.brand_name is not None and r.product_name is not None:
            groups[(r.brand_name, r.color_group, _key(r.product_name, r.brand_name))].append(r)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            gid = min(m.listing_id for m in members)
            n_ret = len({m.retailer for m in members if m.retailer is not None})
            for m in members:
                want[m.listing_id] = (gid, n_ret)
    assert got == want


def test_alias_proposals(spark):
    # Made-up spellings for the test: two near misses and one unrelated name.
    aliases = spark.createDataFrame(
        [("acme", "Acme", ""), ("acme sport", "Acme", "Sport"), ("zephyr", "Zephyr", "")],
        "alias_key string, brand_name string, sub_brand_name string")
    unmapped = spark.createDataFrame(
        [("acme-sport", 3, 2), ("zephyrr", 1, 1), ("qqqq", 5, 1)],
        "brand_key string, n_rows long, n_listings long")
    got = {r.brand_key: r for r in propose_aliases(unmapped, aliases).collect()}
    assert got["acme-sport"].alias_key == "acme sport" and got["acme-sport"].similarity == 1.0
    assert got["acme-sport"].proposed_sub_brand == "Sport"
    assert got["zephyrr"].proposed_brand == "Zephyr"
    assert got["qqqq"].proposed_brand is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_learned_category_beats_rules_on_holdout(spark, request, folder):
    base = request.getfixturevalue(folder)
    state = latest_state(tables.listings(spark, base)).select("listing_id", "product_name", "description",
                                                              "category")
    training, holdout = D.split_labelled(state)
    labels = {r.category for r in training.select("category").distinct().collect()}
    model = category_model(training)
    predicted = predict_category(model, holdout).select("listing_id", "category", "predicted").collect()
    assert {r.predicted for r in predicted} <= labels
    ruled = T.with_category(holdout.withColumn("category_hidden", F.col("category")).drop("category"))
    ruled = ruled.select("category_hidden", "category").collect()
    learned_acc = sum(r.predicted == r.category for r in predicted) / len(predicted)
    rule_acc = sum(r.category == r.category_hidden for r in ruled) / len(ruled)
    assert learned_acc >= rule_acc


def test_learned_category_covers_every_listing(spark, sf001):
    out = D.learned_category(spark, sf001)
    n_state = latest_state(tables.listings(spark, sf001)).count()
    assert out.count() == n_state == out.select("listing_id").distinct().count()


def test_text_clusters_group_equal_names(spark, sf001):
    rows = D.listing_text_clusters(spark, sf001, k=20).collect()
    by_name = defaultdict(set)
    for r in rows:
        brand_words = set(re.findall(r"\w+", (r.brand_name or "").lower()))
        words = tuple(sorted(set(re.findall(r"\w+", (r.product_name or "").lower())) - brand_words))
        by_name[words].add(r.cluster_id)
    # Listings with the same name words (brand removed) have the same features: one cluster each.
    assert all(len(c) == 1 for c in by_name.values())
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.cluster_id] += 1
    assert all(r.cluster_size == sizes[r.cluster_id] for r in rows)


def test_unrelated_spellings_of_other_scripts_get_no_alias(spark):
    # Made-up dictionary and spellings.
    aliases = spark.createDataFrame([("ワコール", "Wacoal", ""), ("--", "Dash", "")],
                                    "alias_key string, brand_name string, sub_brand_name string")
    unmapped = spark.createDataFrame([("шанталь", 3, 2), ("グンゼ", 1, 1), ("!!", 1, 1), ("ワコール.", 1, 1)],
                                     "brand_key string, n_rows long, n_listings long")
    got = {r.brand_key: r.proposed_brand for r in propose_aliases(unmapped, aliases).collect()}
    assert got == {"шанталь": None, "グンゼ": None, "!!": None, "ワコール.": "Wacoal"}
