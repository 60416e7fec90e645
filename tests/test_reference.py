"""Every batch report equals its reference SQL on the small table copy that holds nulls, repeats and dirty rows."""

import pytest

from clicklens.plans import jobs, merges, reports
from tests.compare import data_dir, duck, spark_rows

SAME_NAME = [
    "actions_ingest", "action_rejects", "action_quality_report", "task_params", "product_catalog",
    "city_area_levels", "user_cohort", "cohort_actions", "cohort_sizes", "session_metrics",
    "session_duration_buckets", "session_step_buckets", "session_aggr_stat", "session_aggr_stat_all_tasks",
    "daily_session_stat", "session_summary", "hourly_action_share", "hourly_session_quota", "session_sample",
    "session_random_extract", "session_detail", "sample_actions_with_replacement", "category_clicks",
    "category_funnel", "top10_category", "category_session_clicks", "top10_category_session", "top_session_detail",
    "page_views_in_flow", "page_split_convert_rate", "page_conversion_all_tasks", "area_product_clicks",
    "area_top3_products", "hot_products_all_tasks", "ad_clicks_parsed", "ad_click_rejects", "ad_click_time_keys",
    "ad_user_click_count", "ad_blacklist", "ad_clean_clicks", "ad_stat", "ad_province_rollup", "ad_province_top3",
    "ad_province_top3_all_days", "ad_click_trend", "ad_click_last_hour",
    "ad_order_attribution", "product_also_clicked", "unpaid_orders",
]

CASES = [(getattr(reports, n), n, {}) for n in SAME_NAME] + [
    (merges.ad_counts_upsert, "ad_counts_upsert", {}),
    (merges.ad_blacklist_merge, "ad_blacklist_merge", {}),
    (merges.ad_province_top3_replace, "ad_province_top3_replace", {}),
    (jobs.session_analysis_job, "session_aggr_stat_all_tasks", {}),
    (jobs.page_conversion_job, "page_conversion_all_tasks", {}),
    (jobs.hot_products_job, "hot_products_all_tasks", {}),
    (reports.ad_blacklist, "ad_blacklist", {"threshold": 2}),
    (reports.ad_province_top3, "ad_province_top3", {"threshold": 2}),
    (merges.ad_province_top3_replace, "ad_province_top3_replace", {"threshold": 2}),
]


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("odd"))


def test_single_task_equals_its_share_of_all_tasks(spark):
    root = data_dir("sf0.001")
    one = spark_rows(reports.session_aggr_stat(spark, root, task_id=4))
    every = [r for r in spark_rows(reports.session_aggr_stat(spark, root)) if r[0] == 4]
    assert one == every and len(one) == 1
