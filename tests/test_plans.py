"""Physical plans stay JVM-side, avoid all-pairs joins, and trim top-k before shuffling."""

import pytest

from clicklens.plans import reports
from tests.compare import data_dir

ROOT = data_dir("sf0.001")
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

REPORTS = ["cohort_actions", "session_aggr_stat", "session_sample", "sample_actions_with_replacement",
           "top10_category_session", "page_conversion_all_tasks", "hot_products_all_tasks", "ad_province_top3",
           "ad_click_last_hour", "action_quality_report", "ad_click_trend_windows"]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_all_pairs_operators(spark, name):
    plan = _plan(getattr(reports, name)(spark, ROOT))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


@pytest.mark.parametrize("name", ["top10_category", "top10_category_session", "area_top3_products",
                                  "ad_province_top3", "session_sample"])
def test_top_k_is_trimmed_per_partition(spark, name):
    df = getattr(reports, name)(spark, ROOT)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()
