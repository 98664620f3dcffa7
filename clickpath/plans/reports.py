"""Named batch reports over a folder of the stored tables.

Every function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a lazy DataFrame; parameters default to the values the
analysts use day to day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import ads, categories, filters, funnel, keywords, products, retention, sampling, sessions
from clickpath.operators.tasks import load_task, parse_task_params

from clickpath.session import materialize, prepare, work_dir
from clickpath.sources.ad_lines import parse_ad_clicks
from clickpath.sources.tables import Tables

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def _stored(df: DataFrame, table: str) -> DataFrame:
    """Write a report as a result table in a fresh run folder and return what it holds."""
    path = f"{work_dir(df.sparkSession, table)}/{table}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(prepare(spark), folder)


# -- filters ------------------------------------------------------------------

def filter_time_range(spark, folder, start: str | None = "2026-03-03 00:00:00",
                      end: str | None = "2026-03-10") -> DataFrame:
    return filters.filter_time_range(_tables(spark, folder).user_visit_action, start, end)


def filter_user_segment(spark, folder, ages=(20, 50), genders=("female",),
                        professionals=("engineer", "teacher"), cities=None) -> DataFrame:
    return filters.filter_user_segment(_tables(spark, folder).user_info, ages, genders,
                                       professionals, cities)


def parse_task_params_report(spark, folder) -> DataFrame:
    return parse_task_params(_tables(spark, folder).analysis_task).drop("task_type")


def filter_actions_by_task(spark, folder, task_id: int = 1) -> DataFrame:
    t = _tables(spark, folder)
    task = load_task(t.analysis_task, task_id)
    return filters.filter_by_task(t.user_visit_action, t.user_info, task)


def filter_flow_pages(spark, folder, page_flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    t = _tables(spark, folder)
    return filters.filter_flow_pages(t.user_visit_action, t.user_info, page_flow)


def actions_of_known_users(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return filters.actions_of_known_users(t.user_visit_action, t.user_info)


# -- categories ---------------------------------------------------------------

def category_action_counts(spark, folder, split_ids: bool = False) -> DataFrame:
    return categories.category_action_counts(_tables(spark, folder).user_visit_action,
                                             split_ids=split_ids)


def category_action_counts_split_ids(spark, folder) -> DataFrame:
    return category_action_counts(spark, folder, split_ids=True)


def _top(actions: DataFrame, k: int = 10) -> DataFrame:
    return categories.top_categories(categories.category_action_counts(actions), k)


def segment_top_categories(spark, folder, task_id: int = 1, k: int = 10) -> DataFrame:
    """The leading categories of the actions a stored task selects."""
    t = _tables(spark, folder)
    task = load_task(t.analysis_task, task_id)
    return _top(filters.filter_by_task(t.user_visit_action, t.user_info, task), k)


def top_categories(spark, folder, k: int = 10) -> DataFrame:
    return _stored(_top(_tables(spark, folder).user_visit_action, k), "top10_category")


def top_category_details(spark, folder) -> DataFrame:
    actions = _tables(spark, folder).user_visit_action
    return categories.top_category_details(actions, _top(actions))


def category_session_clicks(spark, folder) -> DataFrame:
    actions = _tables(spark, folder).user_visit_action
    return categories.category_session_clicks(actions, _top(actions))


def category_top_sessions(spark, folder, k: int = 10) -> DataFrame:
    actions = _tables(spark, folder).user_visit_action
    return _stored(categories.category_top_sessions(
        categories.category_session_clicks(actions, _top(actions)), k), "top10_category_session")


def category_purchase_funnel(spark, folder) -> DataFrame:
    """Per category, the sessions that click it, then order it, then pay for it."""
    return categories.category_purchase_funnel(_tables(spark, folder).user_visit_action)


def daily_top_keywords(spark, folder, k: int = 10) -> DataFrame:
    """The keywords that most users searched for on each day."""
    return keywords.daily_top_keywords(_tables(spark, folder).user_visit_action, k)


# -- sessions -----------------------------------------------------------------

def session_stats(spark, folder) -> DataFrame:
    return sessions.session_stats(_tables(spark, folder).user_visit_action)


def session_duration_histogram(spark, folder, close_gap: bool = False) -> DataFrame:
    return sessions.session_duration_histogram(session_stats(spark, folder), close_gap)


def session_duration_histogram_closed_gap(spark, folder) -> DataFrame:
    return session_duration_histogram(spark, folder, close_gap=True)


def session_step_histogram(spark, folder) -> DataFrame:
    return sessions.session_step_histogram(session_stats(spark, folder))


def session_ratio_report(spark, folder) -> DataFrame:
    return sessions.session_ratio_report(session_stats(spark, folder))


# -- sampling -----------------------------------------------------------------

def hourly_sample_quota(spark, folder, n: int = sampling.DEFAULT_SAMPLE_SIZE) -> DataFrame:
    return sampling.hourly_sample_quota(_tables(spark, folder).user_visit_action, n)


def sample_actions_by_hour(spark, folder, n: int = sampling.DEFAULT_SAMPLE_SIZE,
                           seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    return _stored(sampling.sample_actions_by_hour(_tables(spark, folder).user_visit_action, n, seed),
                   "session_detail")


def sample_session_summary(spark, folder, n: int = sampling.DEFAULT_SAMPLE_SIZE,
                           seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    return _stored(sampling.sample_session_summary(sample_actions_by_hour(spark, folder, n, seed)),
                   "session_random_extract")


# -- page flow ----------------------------------------------------------------

def page_transitions(spark, folder) -> DataFrame:
    return funnel.page_transitions(_tables(spark, folder).user_visit_action)


def page_slice_counts(spark, folder, page_flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    t = _tables(spark, folder)
    flow = funnel.validate_flow(page_flow)
    rows = filters.filter_flow_pages(t.user_visit_action, t.user_info, flow)
    return funnel.page_slice_counts(rows, funnel.flow_steps(t.spark, flow))


def page_conversion_rates(spark, folder, page_flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    return funnel.page_conversion_rates(page_slice_counts(spark, folder, page_flow)).drop("scaled")


def page_conversion_report(spark, folder, page_flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    rates = funnel.page_conversion_rates(page_slice_counts(spark, folder, page_flow))
    return funnel.page_conversion_report(rates)


# -- products -----------------------------------------------------------------

def label_area_tier(spark, folder, tiers=None) -> DataFrame:
    return products.label_area_tier(_tables(spark, folder).city_info, tiers)


def label_product_status(spark, folder) -> DataFrame:
    return products.label_product_status(_tables(spark, folder).product_info)


def product_clicks_with_city(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return products.product_clicks_with_city(t.user_visit_action, t.user_info)


def enrich_clicks_city_product(spark, folder, tiers=None) -> DataFrame:
    t = _tables(spark, folder)
    clicks = products.product_clicks_with_city(t.user_visit_action, t.user_info)
    return products.enrich_clicks_city_product(clicks, t.city_info, t.product_info, tiers)


def area_product_clicks(spark, folder, tiers=None) -> DataFrame:
    t = _tables(spark, folder)
    clicks = products.city_click_counts(t.user_visit_action, t.user_info)
    return products.area_product_clicks(
        products.enrich_clicks_city_product(clicks, t.city_info, t.product_info, tiers))


def area_top_products(spark, folder, k: int = 3, tiers=None) -> DataFrame:
    return products.area_top_products(area_product_clicks(spark, folder, tiers), k)


# -- ad clicks (batch) ----------------------------------------------------------

def ad_clicks(spark, folder) -> DataFrame:
    return parse_ad_clicks(_tables(spark, folder).ad_click_log)[0]


def daily_user_ad_counts(spark, folder) -> DataFrame:
    return ads.daily_user_ad_counts(ad_clicks(spark, folder))


def ad_blacklist_users(spark, folder, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.blacklist_users(daily_user_ad_counts(spark, folder), threshold)


def clicks_without_blacklist(spark, folder, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    clicks = ad_clicks(spark, folder)
    listed = ads.blacklist_users(ads.daily_user_ad_counts(clicks), threshold)
    return ads.drop_blacklisted(clicks, listed)


def ad_city_daily_counts(spark, folder) -> DataFrame:
    return ads.city_daily_counts(clicks_without_blacklist(spark, folder))


def ad_province_totals(spark, folder) -> DataFrame:
    return ads.province_totals(ad_city_daily_counts(spark, folder))


def province_top_ads(spark, folder, k: int = 3) -> DataFrame:
    return ads.province_top_ads(ad_province_totals(spark, folder), k)


def province_top_ads_across_days(spark, folder, k: int = 3) -> DataFrame:
    return ads.province_top_ads(ad_province_totals(spark, folder), k, per_day=False)


def ad_minute_counts(spark, folder) -> DataFrame:
    return ads.ad_minute_counts(clicks_without_blacklist(spark, folder))


def ad_trend_last_hour(spark, folder, span_minutes: int = ads.DEFAULT_TREND_SPAN_MINUTES) -> DataFrame:
    # The minute table is read twice (newest minute, then the span), so it is
    # materialised once rather than recomputed from the raw log.
    return ads.trend_last_span(materialize(ad_minute_counts(spark, folder)), span_minutes)


def keyword_click_through(spark, folder) -> DataFrame:
    return keywords.keyword_click_through(_tables(spark, folder).user_visit_action)


def user_retention(spark, folder) -> DataFrame:
    return retention.user_retention(_tables(spark, folder).user_visit_action)
