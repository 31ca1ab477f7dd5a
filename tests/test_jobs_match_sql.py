"""Verify that each job with an exact result matches its DuckDB reference query in columns, types and rows."""

import pytest

from tests.support import assert_matches_sql
from tillworks.analytics import (
    baskets,
    baskets_sql,
    member_value,
    member_value_sql,
    products,
    products_sql,
    resellers,
    resellers_sql,
    retention,
    retention_sql,
    sales_kpis,
    sales_kpis_sql,
)
from tillworks.audits import (
    feed_quality,
    feed_quality_sql,
    lookup_quality,
    lookup_quality_sql,
    reconciliation,
    reconciliation_sql,
)
from tillworks.maintenance import (
    daily_sales,
    daily_sales_sql,
    order_headers,
    order_headers_sql,
    order_ranks,
    order_ranks_sql,
)
from tillworks.models import demand, demand_sql
from tillworks.plans import (
    city_sales,
    city_sales_sql,
    marketplace,
    marketplace_sql,
    members,
    members_sql,
    product_sales,
    product_sales_sql,
    video,
    video_sql,
)
from tillworks.streaming import (
    city_join,
    dedupe,
    final_tables_sql,
    line_labels,
    live_sales,
    member_totals,
    order_bursts,
    video_payments,
)

SQL_BY_JOB = {
    marketplace.marketplace_member_table_build: marketplace_sql.MEMBER_TABLE_SQL,
    marketplace.marketplace_shopper_years: marketplace_sql.SHOPPER_YEARS_SQL,
    marketplace.marketplace_order_rank: marketplace_sql.ORDER_RANK_SQL,
    marketplace.marketplace_product_labels: marketplace_sql.PRODUCT_LABELS_SQL,
    marketplace.marketplace_life_stages: marketplace_sql.LIFE_STAGES_SQL,
    marketplace.marketplace_member_profiles: marketplace_sql.MEMBER_PROFILES_SQL,
    members.marketplace_first_registration: members_sql.FIRST_REGISTRATION_SQL,
    members.members_with_kid: members_sql.MEMBERS_WITH_KID_SQL,
    members.scalper_shoppers: members_sql.SCALPER_SHOPPERS_SQL,
    video.video_member_table_build: video_sql.MEMBER_TABLE_SQL,
    video.video_shopper_years: video_sql.SHOPPER_YEARS_SQL,
    video.video_order_payment_time: video_sql.ORDER_PAYMENT_TIME_SQL,
    video.video_order_rank: video_sql.ORDER_RANK_SQL,
    video.video_product_labels: video_sql.PRODUCT_LABELS_SQL,
    video.video_life_stages: video_sql.LIFE_STAGES_SQL,
    product_sales.sku_line_fact: product_sales_sql.SKU_LINE_FACT_SQL,
    product_sales.sku_report_pack: product_sales_sql.SKU_REPORT_PACK_SQL,
    product_sales.fy_sales_by_product_line: product_sales_sql.FY_SALES_BY_PRODUCT_LINE_SQL,
    product_sales.ytd_sales_by_product_line: product_sales_sql.YTD_SALES_BY_PRODUCT_LINE_SQL,
    product_sales.fy_sales_by_focus_sku: product_sales_sql.FY_SALES_BY_FOCUS_SKU_SQL,
    product_sales.ytd_sales_by_focus_sku: product_sales_sql.YTD_SALES_BY_FOCUS_SKU_SQL,
    product_sales.fy_sales_by_adult_flag: product_sales_sql.FY_SALES_BY_ADULT_FLAG_SQL,
    product_sales.ytd_sales_by_adult_flag: product_sales_sql.YTD_SALES_BY_ADULT_FLAG_SQL,
    product_sales.fy_sales_total: product_sales_sql.FY_SALES_TOTAL_SQL,
    product_sales.ytd_sales_total: product_sales_sql.YTD_SALES_TOTAL_SQL,
    city_sales.order_delivery_cities: city_sales_sql.ORDER_DELIVERY_CITIES_SQL,
    city_sales.city_line_fact: city_sales_sql.CITY_LINE_FACT_SQL,
    city_sales.city_report_pack: city_sales_sql.CITY_REPORT_PACK_SQL,
    city_sales.fy_sales_by_city_type: city_sales_sql.FY_SALES_BY_CITY_TYPE_SQL,
    city_sales.ytd_sales_by_city_type: city_sales_sql.YTD_SALES_BY_CITY_TYPE_SQL,
    city_sales.fy_sales_by_city: city_sales_sql.FY_SALES_BY_CITY_SQL,
    city_sales.ytd_sales_by_city: city_sales_sql.YTD_SALES_BY_CITY_SQL,
    lookup_quality.lookup_key_audit: lookup_quality_sql.LOOKUP_KEY_AUDIT_SQL,
    lookup_quality.sales_fanout_audit: lookup_quality_sql.SALES_FANOUT_AUDIT_SQL,
    lookup_quality.unmatched_lookup_audit: lookup_quality_sql.UNMATCHED_LOOKUP_AUDIT_SQL,
    reconciliation.sales_filter_waterfall: reconciliation_sql.SALES_FILTER_WATERFALL_SQL,
    reconciliation.video_source_reconciliation: reconciliation_sql.VIDEO_SOURCE_RECONCILIATION_SQL,
    feed_quality.calendar_gap_audit: feed_quality_sql.CALENDAR_GAP_AUDIT_SQL,
    feed_quality.resent_line_audit: feed_quality_sql.RESENT_LINE_AUDIT_SQL,
    feed_quality.late_arrival_profile: feed_quality_sql.LATE_ARRIVAL_PROFILE_SQL,
    feed_quality.scalper_list_audit: feed_quality_sql.SCALPER_LIST_AUDIT_SQL,
    sales_kpis.life_stage_kpis: sales_kpis_sql.LIFE_STAGE_KPIS_SQL,
    sales_kpis.ytd_life_stage_growth: sales_kpis_sql.YTD_LIFE_STAGE_GROWTH_SQL,
    sales_kpis.city_tier_kpis: sales_kpis_sql.CITY_TIER_KPIS_SQL,
    sales_kpis.demographic_sales_cube: sales_kpis_sql.DEMOGRAPHIC_SALES_CUBE_SQL,
    sales_kpis.member_sales_share: sales_kpis_sql.MEMBER_SALES_SHARE_SQL,
    sales_kpis.video_store_kpis: sales_kpis_sql.VIDEO_STORE_KPIS_SQL,
    sales_kpis.cross_platform_members: sales_kpis_sql.CROSS_PLATFORM_MEMBERS_SQL,
    sales_kpis.ytd_month_end_backfill: sales_kpis_sql.YTD_MONTH_END_BACKFILL_SQL,
    products.price_tier_mix: products_sql.PRICE_TIER_MIX_SQL,
    products.novelty_sales_share: products_sql.NOVELTY_SALES_SHARE_SQL,
    products.top_skus_per_city: products_sql.TOP_SKUS_PER_CITY_SQL,
    products.launch_sales_curve: products_sql.LAUNCH_SALES_CURVE_SQL,
    products.focus_window_uplift: products_sql.FOCUS_WINDOW_UPLIFT_SQL,
    retention.recruiting_skus: retention_sql.RECRUITING_SKUS_SQL,
    retention.repeat_purchase_ladder: retention_sql.REPEAT_PURCHASE_LADDER_SQL,
    retention.cohort_retention_matrix: retention_sql.COHORT_RETENTION_MATRIX_SQL,
    retention.annual_shopper_flow: retention_sql.ANNUAL_SHOPPER_FLOW_SQL,
    retention.registration_conversion: retention_sql.REGISTRATION_CONVERSION_SQL,
    retention.rolling_active_members: retention_sql.ROLLING_ACTIVE_MEMBERS_SQL,
    member_value.member_rfm_scores: member_value_sql.MEMBER_RFM_SCORES_SQL,
    member_value.member_sales_concentration: member_value_sql.MEMBER_SALES_CONCENTRATION_SQL,
    baskets.basket_sku_pairs: baskets_sql.BASKET_SKU_PAIRS_SQL,
    baskets.frequent_sku_bundles: baskets_sql.FREQUENT_SKU_BUNDLES_SQL,
    baskets.product_line_transitions: baskets_sql.PRODUCT_LINE_TRANSITIONS_SQL,
    resellers.scalper_sku_exposure: resellers_sql.SCALPER_SKU_EXPOSURE_SQL,
    resellers.shopper_identity_clusters: resellers_sql.SHOPPER_IDENTITY_CLUSTERS_SQL,
    resellers.scalper_ring_distance: resellers_sql.SCALPER_RING_DISTANCE_SQL,
    resellers.scalper_risk_spread: resellers_sql.SCALPER_RISK_SPREAD_SQL,
    order_headers.order_head_upsert: order_headers_sql.ORDER_HEAD_UPSERT_SQL,
    order_ranks.order_rank_incremental_merge: order_ranks_sql.ORDER_RANK_INCREMENTAL_MERGE_SQL,
    daily_sales.daily_sales_restatement: daily_sales_sql.DAILY_SALES_RESTATEMENT_SQL,
    live_sales.stream_daily_sales: final_tables_sql.DAILY_SALES_SQL,
    line_labels.stream_sku_line_labels: final_tables_sql.SKU_LINE_LABELS_SQL,
    dedupe.stream_line_dedupe: final_tables_sql.LINE_DEDUPE_SQL,
    city_join.stream_line_city_join: final_tables_sql.LINE_CITY_JOIN_SQL,
    member_totals.stream_member_totals_upsert: final_tables_sql.MEMBER_TOTALS_UPSERT_SQL,
    order_bursts.stream_order_bursts: final_tables_sql.ORDER_BURSTS_SQL,
    video_payments.stream_video_payment_time: final_tables_sql.VIDEO_PAYMENT_TIME_SQL,
    demand.sku_price_elasticity: demand_sql.SKU_PRICE_ELASTICITY_SQL,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, sample_warehouse, job):
    assert assert_matches_sql(
        job(spark, sample_warehouse), SQL_BY_JOB[job], sample_warehouse
    )


@parametrize_jobs
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_with_skew_handling(spark, awkward_warehouse, job):
    assert assert_matches_sql(
        job(spark, awkward_warehouse), SQL_BY_JOB[job], awkward_warehouse
    )
