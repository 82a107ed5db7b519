"""Each catalog job equals an independent DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from shelfspark.plans import catalog as C
from shelfspark.plans import discovery as D
from shelfspark.plans import duckdb_sql as Q
from shelfspark.plans import reports as R
from shelfspark.plans import state as S
from tests.compare import assert_same_rows, duck

CASES = {
    "null_profile": (C.null_profile, Q.NULL_PROFILE_SQL),
    "dedup_rows": (C.dedup_rows, Q.DEDUP_ROWS_SQL),
    "dedup_audit": (C.dedup_audit, Q.DEDUP_AUDIT_SQL),
    "split_lists": (C.split_lists, Q.SPLIT_LISTS_SQL),
    "join_lists": (C.join_lists, Q.JOIN_LISTS_SQL),
    "explode_sizes": (C.explode_sizes, Q.EXPLODE_SIZES_SQL),
    "clean_size_token": (C.clean_size_token, Q.CLEAN_SIZE_TOKEN_SQL),
    "parse_size_parts": (C.parse_size_parts, Q.PARSE_SIZE_PARTS_SQL),
    "size_group": (C.size_group, Q.SIZE_GROUP_SQL),
    "filter_sizes": (C.filter_sizes, Q.FILTER_SIZES_SQL),
    "size_availability": (C.size_availability, Q.SIZE_AVAILABILITY_SQL),
    "size_token_vocabulary": (C.size_token_vocabulary, Q.SIZE_TOKEN_VOCABULARY_SQL),
    "available_not_offered": (C.available_not_offered, Q.AVAILABLE_NOT_OFFERED_SQL),
    "list_counts": (C.list_counts, Q.LIST_COUNTS_SQL),
    "availability_ratio": (C.availability_ratio, Q.AVAILABILITY_RATIO_SQL),
    "availability_status": (C.availability_status, Q.AVAILABILITY_STATUS_SQL),
    "segment_sanction": (C.segment_sanction, Q.SEGMENT_SANCTION_SQL),
    "clean_availability_ratio": (C.clean_availability_ratio, Q.CLEAN_AVAILABILITY_RATIO_SQL),
    "null_outliers": (C.null_outliers, Q.NULL_OUTLIERS_SQL),
    "assign_category": (C.assign_category, Q.ASSIGN_CATEGORY_SQL),
    "assign_subcategory": (C.assign_subcategory, Q.ASSIGN_SUBCATEGORY_SQL),
    "canonical_brand": (C.canonical_brand, Q.CANONICAL_BRAND_SQL),
    "color_family": (C.color_family, Q.COLOR_FAMILY_SQL),
    "exclude_category_sizes": (C.exclude_category_sizes, Q.EXCLUDE_CATEGORY_SIZES_SQL),
    "unmapped_brand_report": (C.unmapped_brand_report, Q.UNMAPPED_BRAND_REPORT_SQL),
    "listing_validation_quarantine": (C.listing_validation_quarantine, Q.LISTING_VALIDATION_QUARANTINE_SQL),
    "listings_enriched": (C.listings_enriched, Q.LISTINGS_ENRICHED_SQL),
    "inventory_size_share": (C.inventory_size_share, Q.INVENTORY_SIZE_SHARE_SQL),
    "listing_latest_state": (S.listing_latest_state, Q.LISTING_LATEST_STATE_SQL),
    "price_change_events": (S.price_change_events, Q.PRICE_CHANGE_EVENTS_SQL),
    "availability_change_events": (S.availability_change_events, Q.AVAILABILITY_CHANGE_EVENTS_SQL),
    "category_price_summary": (S.category_price_summary, Q.CATEGORY_PRICE_SUMMARY_SQL),
    "top_brands_per_retailer": (S.top_brands_per_retailer, Q.TOP_BRANDS_PER_RETAILER_SQL),
    "late_arrival_report": (R.late_arrival_report, Q.LATE_ARRIVAL_REPORT_SQL),
    "daily_retailer_availability": (R.daily_retailer_availability, Q.DAILY_RETAILER_AVAILABILITY_SQL),
    "retailer_availability_scorecard": (R.retailer_availability_scorecard, Q.RETAILER_AVAILABILITY_SCORECARD_SQL),
    "brand_size_group_mix": (R.brand_size_group_mix, Q.BRAND_SIZE_GROUP_MIX_SQL),
    "status_cube": (R.status_cube, Q.STATUS_CUBE_SQL),
    "extra_large_shortfall": (R.extra_large_shortfall, Q.EXTRA_LARGE_SHORTFALL_SQL),
    "cross_retailer_price_spread": (D.cross_retailer_price_spread, Q.CROSS_RETAILER_PRICE_SPREAD_SQL),
    "cross_retailer_product_match": (D.cross_retailer_product_match, Q.CROSS_RETAILER_PRODUCT_MATCH_SQL),
    "stockout_episodes": (S.stockout_episodes, Q.STOCKOUT_EPISODES_SQL),
    "size_run_gaps": (C.size_run_gaps, Q.SIZE_RUN_GAPS_SQL),
    "retailer_assortment_depth": (S.retailer_assortment_depth, Q.RETAILER_ASSORTMENT_DEPTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_duckdb(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, base)
    want = duck(base, sql)
    assert_same_rows(got, want)
