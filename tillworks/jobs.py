"""Registry of warehouse jobs, keyed by name. Each takes `(spark, source)` and returns a DataFrame."""

from tillworks.analytics import (
    baskets,
    estimates,
    member_value,
    products,
    resellers,
    retention,
    sales_kpis,
)
from tillworks.audits import feed_quality, lookup_quality, reconciliation
from tillworks.maintenance import daily_sales, order_headers, order_ranks
from tillworks.models import (
    anomalies,
    demand,
    next_year,
    recommendations,
    segments,
    shopper_traits,
)
from tillworks.plans import (
    city_sales,
    marketplace,
    members,
    product_sales,
    refresh,
    video,
)
from tillworks.streaming import (
    city_join,
    dedupe,
    line_labels,
    live_sales,
    member_totals,
    order_bursts,
    video_payments,
)

JOBS = {
    job.__name__: job
    for job in (
        marketplace.marketplace_member_table_build,
        marketplace.marketplace_shopper_years,
        marketplace.marketplace_order_rank,
        marketplace.marketplace_product_labels,
        marketplace.marketplace_life_stages,
        marketplace.marketplace_member_profiles,
        members.marketplace_first_registration,
        members.members_with_kid,
        members.scalper_shoppers,
        video.video_member_table_build,
        video.video_shopper_years,
        video.video_order_payment_time,
        video.video_order_rank,
        video.video_product_labels,
        video.video_life_stages,
        product_sales.sku_line_fact,
        product_sales.sku_report_pack,
        product_sales.fy_sales_by_product_line,
        product_sales.ytd_sales_by_product_line,
        product_sales.fy_sales_by_focus_sku,
        product_sales.ytd_sales_by_focus_sku,
        product_sales.fy_sales_by_adult_flag,
        product_sales.ytd_sales_by_adult_flag,
        product_sales.fy_sales_total,
        product_sales.ytd_sales_total,
        city_sales.order_delivery_cities,
        city_sales.city_line_fact,
        city_sales.city_report_pack,
        city_sales.fy_sales_by_city_type,
        city_sales.ytd_sales_by_city_type,
        city_sales.fy_sales_by_city,
        city_sales.ytd_sales_by_city,
        lookup_quality.lookup_key_audit,
        lookup_quality.sales_fanout_audit,
        lookup_quality.unmatched_lookup_audit,
        reconciliation.sales_filter_waterfall,
        reconciliation.video_source_reconciliation,
        feed_quality.calendar_gap_audit,
        feed_quality.resent_line_audit,
        feed_quality.late_arrival_profile,
        feed_quality.scalper_list_audit,
        sales_kpis.life_stage_kpis,
        sales_kpis.ytd_life_stage_growth,
        sales_kpis.city_tier_kpis,
        sales_kpis.demographic_sales_cube,
        sales_kpis.member_sales_share,
        sales_kpis.video_store_kpis,
        sales_kpis.cross_platform_members,
        sales_kpis.ytd_month_end_backfill,
        products.price_tier_mix,
        products.novelty_sales_share,
        products.top_skus_per_city,
        products.launch_sales_curve,
        products.focus_window_uplift,
        retention.recruiting_skus,
        retention.repeat_purchase_ladder,
        retention.cohort_retention_matrix,
        retention.annual_shopper_flow,
        retention.registration_conversion,
        retention.rolling_active_members,
        member_value.member_rfm_scores,
        member_value.member_sales_concentration,
        baskets.basket_sku_pairs,
        baskets.frequent_sku_bundles,
        baskets.product_line_transitions,
        resellers.scalper_sku_exposure,
        resellers.shopper_identity_clusters,
        resellers.scalper_ring_distance,
        resellers.scalper_risk_spread,
        estimates.approx_shopper_reach,
        estimates.approx_product_line_overlap,
        estimates.approx_order_value_quantiles,
        estimates.approx_heavy_buyers,
        refresh.full_refresh_run,
        order_headers.order_head_upsert,
        order_ranks.order_rank_incremental_merge,
        daily_sales.daily_sales_restatement,
        live_sales.stream_daily_sales,
        line_labels.stream_sku_line_labels,
        dedupe.stream_line_dedupe,
        city_join.stream_line_city_join,
        member_totals.stream_member_totals_upsert,
        order_bursts.stream_order_bursts,
        video_payments.stream_video_payment_time,
        next_year.member_return_model,
        next_year.member_value_forecast,
        shopper_traits.scalper_detection_model,
        shopper_traits.has_kid_model,
        segments.member_segments,
        recommendations.sku_recommendations,
        demand.weekly_demand_forecast,
        demand.sku_price_elasticity,
        anomalies.sales_anomaly_alerts,
    )
}
