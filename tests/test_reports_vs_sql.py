"""Every report with expected-row SQL gives the same rows as DuckDB over the same tables."""

import pytest

from clickpath.plans import jobs, loads, reports, task_reports
from clickpath.plans.oracles import oracle_queries
from tests.compare import assert_same, duck
from tests.conftest import data_dir

BATCH = {
    "parse_task_params": reports.parse_task_params_report,
    "filter_time_range": reports.filter_time_range,
    "filter_user_segment": reports.filter_user_segment,
    "filter_actions_by_task": reports.filter_actions_by_task,
    "filter_flow_pages": reports.filter_flow_pages,
    "actions_of_known_users": reports.actions_of_known_users,
    "product_clicks_with_city": reports.product_clicks_with_city,
    "enrich_clicks_city_product": reports.enrich_clicks_city_product,
    "top_category_details": reports.top_category_details,
    "category_action_counts": reports.category_action_counts,
    "category_action_counts_split_ids": reports.category_action_counts_split_ids,
    "top_categories": reports.top_categories,
    "category_session_clicks": reports.category_session_clicks,
    "category_top_sessions": reports.category_top_sessions,
    "session_stats": reports.session_stats,
    "session_duration_histogram": reports.session_duration_histogram,
    "session_duration_histogram_closed_gap": reports.session_duration_histogram_closed_gap,
    "session_step_histogram": reports.session_step_histogram,
    "session_ratio_report": reports.session_ratio_report,
    "hourly_sample_quota": reports.hourly_sample_quota,
    "page_transitions": reports.page_transitions,
    "page_slice_counts": reports.page_slice_counts,
    "page_conversion_rates": reports.page_conversion_rates,
    "page_conversion_report": reports.page_conversion_report,
    "label_area_tier": reports.label_area_tier,
    "label_product_status": reports.label_product_status,
    "category_purchase_funnel": reports.category_purchase_funnel,
    "daily_top_keywords": reports.daily_top_keywords,
    "area_product_clicks": reports.area_product_clicks,
    "area_top_products": reports.area_top_products,
    "daily_user_ad_counts": reports.daily_user_ad_counts,
    "ad_blacklist_users": reports.ad_blacklist_users,
    "clicks_without_blacklist": reports.clicks_without_blacklist,
    "ad_city_daily_counts": reports.ad_city_daily_counts,
    "ad_province_totals": reports.ad_province_totals,
    "province_top_ads": reports.province_top_ads,
    "province_top_ads_across_days": reports.province_top_ads_across_days,
    "ad_minute_counts": reports.ad_minute_counts,
    "ad_trend_last_hour": reports.ad_trend_last_hour,
    "ad_stat_upsert": loads.ad_stat_upsert,
    "ingest_ad_click_lines": loads.ingest_ad_click_lines,
    "ingest_action_log_lines": loads.ingest_action_log_lines,
    "keyword_click_through": reports.keyword_click_through,
    "user_retention": reports.user_retention,
    "action_log_compaction_job": loads.action_log_compaction_job,
    "ad_payment_attribution_job": loads.ad_payment_attribution_job,
    "daily_traffic_refresh_job": loads.daily_traffic_refresh_job,
    "session_detail_insert_missing": loads.session_detail_insert_missing,
    "session_analysis_job": jobs.session_analysis_job,
    "page_conversion_job": jobs.page_conversion_job,
    "hot_products_job": jobs.hot_products_job,
    "task_top_categories": task_reports.task_top_categories,
    "task_session_profile": task_reports.task_session_profile,
    "task_page_conversion_all": task_reports.task_page_conversion_all,
    "task_hot_products_all": task_reports.task_hot_products_all,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(BATCH))
def test_report_matches_sql(spark, folder, con, name):
    df = BATCH[name](spark, folder)
    assert_same(df, con, oracle_queries()[name])
