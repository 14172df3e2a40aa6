"""Every exactly specified job equals its DuckDB restatement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from cartograph.plans import jobs
from cartograph.plans import reference_sql as R
from tests.compare import assert_same_rows

CASES = {
    "purchases_with_ip_number": (jobs.purchases_with_ip_number, R.PURCHASES_WITH_IP_NUMBER_SQL),
    "sql_ip_functions": (jobs.sql_ip_functions, R.BLOCK_HOST_BOUNDS_SQL),
    "range_join": (jobs.range_join, R.RANGE_JOIN_SQL),
    "range_lookup": (jobs.range_lookup, R.NARROWEST_COUNTRY_SQL),
    "purchases_with_country": (jobs.purchases_with_country, R.PURCHASES_WITH_COUNTRY_SQL),
    "unmatched_purchases": (jobs.unmatched_purchases, R.UNMATCHED_PURCHASES_SQL),
    "most_specific_block_lookup": (jobs.most_specific_block_lookup, R.MOST_SPECIFIC_BLOCK_SQL),
    "coalesce_adjacent_ranges": (jobs.coalesce_adjacent_ranges, R.COALESCED_RANGES_SQL),
    "block_quality_report": (jobs.block_quality_report, R.BLOCK_QUALITY_SQL),
    "block_address_counts": (jobs.block_address_counts, R.BLOCK_ADDRESS_COUNTS_SQL),
    "materialize_table": (jobs.materialize_table, R.PURCHASES_WITH_COUNTRY_SQL),
    "report_violations": (jobs.report_violations, R.REPORT_VIOLATIONS_SQL),
    "purchase_lines": (jobs.purchase_lines, R.PURCHASE_LINES_SQL),
    "cluster_ranges": (jobs.cluster_ranges, R.COUNTRY_RANGES_SQL),
    "sorted_ranges": (jobs.sorted_ranges, R.SORTED_RANGES_SQL),
    "dedupe_landed_events": (jobs.dedupe_landed_events, R.DEDUPED_EVENTS_SQL),
    "parse_purchases": (jobs.parse_purchases, R.PARSED_PURCHASES_SQL),
    "event_date_parts": (jobs.event_date_parts, R.EVENT_DATE_PARTS_SQL),
    "cidr_ranges": (jobs.cidr_ranges, R.CIDR_RANGES_SQL),
    "join_blocks_locations": (jobs.join_blocks_locations, R.BLOCKS_WITH_LOCATION_SQL),
    "filter_named_countries": (jobs.filter_named_countries, R.NAMED_LOCATIONS_SQL),
    "country_ranges": (jobs.country_ranges, R.COUNTRY_RANGES_SQL),
    "country_ranges_whole_block": (jobs.country_ranges_whole_block, R.WHOLE_BLOCK_RANGES_SQL),
    "check_disjoint_ranges": (jobs.check_disjoint_ranges, R.OVERLAPPING_RANGE_PAIRS_SQL),
    "clean_country_names": (jobs.clean_country_names, R.CLEAN_COUNTRY_NAMES_SQL),
    "category_counts": (jobs.category_counts, R.CATEGORY_COUNTS_SQL),
    "top_categories": (jobs.top_categories, R.TOP_CATEGORIES_SQL),
    "product_counts": (jobs.product_counts, R.PRODUCT_COUNTS_SQL),
    "product_ranks": (jobs.product_ranks, R.PRODUCT_RANKS_SQL),
    "top_products_per_category": (jobs.top_products_per_category, R.TOP_PRODUCTS_SQL),
    "top_product_lists": (jobs.top_product_lists, R.TOP_PRODUCT_LISTS_SQL),
    "country_spend": (jobs.country_spend, R.COUNTRY_SPEND_SQL),
    "top_countries_by_spend": (jobs.top_countries_by_spend, R.TOP_COUNTRIES_SQL),
    "money_rounding": (jobs.money_rounding, R.MONEY_ROUNDING_SQL),
    "distribute_sorted": (jobs.distribute_sorted, R.TOP_PRODUCTS_WITH_RANK_SQL),
    "daily_purchase_counts": (jobs.daily_purchase_counts, R.DAILY_PURCHASE_COUNTS_SQL),
    "top_categories_for_days": (jobs.top_categories_for_days, R.TOP_CATEGORIES_FOR_DAYS_SQL),
    "daily_country_spend": (jobs.daily_country_spend, R.DAILY_COUNTRY_SPEND_SQL),
    "spend_by_continent": (jobs.spend_by_continent, R.SPEND_BY_CONTINENT_SQL),
    "top_products_per_country": (jobs.top_products_per_country, R.TOP_PRODUCTS_PER_COUNTRY_SQL),
    "proxy_purchases": (jobs.proxy_purchases, R.PROXY_PURCHASES_SQL),
    "top_client_ips": (jobs.top_client_ips, R.TOP_CLIENT_IPS_SQL),
    "category_price_stats": (jobs.category_price_stats, R.CATEGORY_PRICE_STATS_SQL),
    "product_catalog": (jobs.product_catalog, R.PRODUCT_CATALOG_SQL),
    "products_bought_together": (jobs.products_bought_together, R.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "buyer_retention": (jobs.buyer_retention, R.BUYER_RETENTION_SQL),
    "disjoint_country_ranges": (jobs.disjoint_country_ranges, R.DISJOINT_COUNTRIES_SQL),
    "purchase_sessions": (jobs.purchase_sessions, R.PURCHASE_SESSIONS_SQL),
    "hourly_purchase_profile": (jobs.hourly_purchase_profile, R.HOURLY_PROFILE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, data_root, name, scale):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)
