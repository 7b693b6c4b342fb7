"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from shoplens.plans import build, jobs, publish
from shoplens.streaming import incremental, reminders

#: Job name -> function of (spark, folder of raw tables).
JOBS = {
    "stage_orders": jobs.stage_orders,
    "stage_order_items": jobs.stage_order_items,
    "stage_products": jobs.stage_products,
    "stage_users": jobs.stage_users,
    "stage_events": jobs.stage_events,
    "stage_inventory": jobs.stage_inventory,
    "stage_marketing": jobs.stage_marketing,
    "daily_sales": jobs.daily_sales,
    "daily_marketing": jobs.daily_marketing,
    "daily_pnl": jobs.daily_pnl,
    "pnl_trends": jobs.pnl_trends,
    "pnl_trends_calendar": jobs.pnl_trends_calendar,
    "executive_kpis": jobs.executive_kpis,
    "revenue_spend_trend": jobs.revenue_spend_trend,
    "sessionize": jobs.sessionize,
    "session_metrics": jobs.session_metrics,
    "conversion_funnel": jobs.conversion_funnel,
    "channel_daily_funnel": jobs.channel_daily_funnel,
    "product_view_conversion": jobs.product_view_conversion,
    "daily_unique_visitors_approx": jobs.daily_unique_visitors_approx,
    "session_duration_quantiles_approx": jobs.session_duration_quantiles_approx,
    "campaign_attribution": jobs.campaign_attribution,
    "last_touch_attribution": jobs.last_touch_attribution,
    "multi_touch_attribution": jobs.multi_touch_attribution,
    "attribution_comparison": jobs.attribution_comparison,
    "campaign_performance": jobs.campaign_performance,
    "campaign_summary": jobs.campaign_summary,
    "top_campaigns": jobs.top_campaigns,
    "platform_roas": jobs.platform_roas,
    "campaign_reach_approx": jobs.campaign_reach_approx,
    "spend_share": jobs.spend_share,
    "daily_platform_spend": jobs.daily_platform_spend,
    "user_acquisition": jobs.user_acquisition,
    "ltv_by_source": jobs.ltv_by_source,
    "customer_profiles": jobs.customer_profiles,
    "rfm_segments": jobs.rfm_segments,
    "rfm_segments_best_high": jobs.rfm_segments_best_high,
    "segment_summary": jobs.segment_summary,
    "segment_by_channel": jobs.segment_by_channel,
    "top_customers": jobs.top_customers,
    "customer_360": jobs.customer_360,
    "cohort_retention": jobs.cohort_retention,
    "cohort_retention_by_channel": jobs.cohort_retention_by_channel,
    "retention_matrix": jobs.retention_matrix,
    "product_performance": jobs.product_performance,
    "top_products": jobs.top_products,
    "product_portfolio": jobs.product_portfolio,
    "inventory_forecast": jobs.inventory_forecast,
    "inventory_kpis": jobs.inventory_kpis,
    "inventory_status_share": jobs.inventory_status_share,
    "overstocked_products": jobs.overstocked_products,
    "dead_stock": jobs.dead_stock,
    "stock_cover_by_category": jobs.stock_cover_by_category,
    "reorder_value": jobs.reorder_value,
    "inventory_value_by_category": jobs.inventory_value_by_category,
    "refund_impact": jobs.refund_impact,
    "delivery_lead_times": jobs.delivery_lead_times,
    "stock_ageing": jobs.stock_ageing,
    "stock_movement": jobs.stock_movement,
    "reconcile_revenue": jobs.reconcile_revenue,
    "revenue_by_region": jobs.revenue_by_region,
    "products_bought_together": jobs.products_bought_together,
    "session_path_top": jobs.session_path_top,
    "abandoned_carts": jobs.abandoned_carts,
    "segment_migration": jobs.segment_migration,
    "repurchase_forecast": jobs.repurchase_forecast,
    "data_driven_attribution": jobs.data_driven_attribution,
    "ordered_funnel": jobs.ordered_funnel,
    "second_purchase_curve": jobs.second_purchase_curve,
    "lost_sales": jobs.lost_sales,
    "product_cost_history": jobs.product_cost_history,
    "demand_forecast": jobs.demand_forecast,
    "unusual_days": jobs.unusual_days,
    "spend_effect": jobs.spend_effect,
    "visitors_by_range": jobs.visitors_by_range,
    "match_customers": jobs.match_customers,
    "check_unique_keys": jobs.check_unique_keys,
    "check_not_null": jobs.check_not_null,
    "check_relationships": jobs.check_relationships,
    "check_accepted_values": jobs.check_accepted_values,
    "check_expressions": jobs.check_expressions,
    "run_quality_tests": jobs.run_quality_tests,
    "load_raw_sources": build.load_raw_sources,
    "build_all_models": build.build_all_models,
    "refresh_recent_pnl": build.refresh_recent_pnl,
    "publish_models": publish.publish_models,
    "build_dashboards": publish.build_dashboards,
    "clean_sources": publish.clean_sources,
    "write_sessions_partitioned": build.write_sessions_partitioned,
    "quarantine_order_items": build.quarantine_order_items,
    "stream_sessionize": incremental.run_stream_sessionize,
    "stream_daily_pnl": incremental.run_stream_daily_pnl,
    "stream_session_metrics": incremental.run_stream_session_metrics,
    "cart_reminders": reminders.run_stream_cart_reminders,
}
