"""Distinct-count estimates stay within 5% of the exact counts."""

import pytest
from pyspark.sql import functions as F

from clicklens.operators import ads
from clicklens.plans import reports
from tests.compare import data_dir

SCALES = ["sf0.01", "sf0.1"]


def _within(est, exact, key):
    e = {tuple(r[k] for k in key): r for r in est.collect()}
    x = {tuple(r[k] for k in key): r["n"] for r in exact.collect()}
    assert set(e) == set(x)
    for k, n in x.items():
        value = e[k][[c for c in e[k].asDict() if c.endswith("_estimate")][0]]
        assert abs(value - n) <= 0.05 * n, (k, value, n)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_users_and_sessions(spark, scale):
    root = data_dir(scale)
    typed = reports.actions_ingest(spark, root).withColumn("day", F.to_date("action_time"))
    _within(reports.approx_daily_active_users(spark, root),
            typed.groupBy("day").agg(F.count_distinct("user_id").alias("n")), ["day"])
    _within(reports.approx_daily_sessions(spark, root),
            typed.groupBy("day").agg(F.count_distinct("session_id").alias("n")), ["day"])


@pytest.mark.parametrize("scale", SCALES)
def test_ad_unique_users(spark, scale):
    root = data_dir(scale)
    keyed = ads.with_time_keys(ads.parsed_clicks(reports.tables.ad_click_log(spark, root)))
    _within(reports.approx_ad_unique_users(spark, root),
            keyed.groupBy("date", "ad_id").agg(F.count_distinct("user_id").alias("n")), ["date", "ad_id"])
