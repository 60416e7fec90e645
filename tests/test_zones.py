"""Results do not depend on the session time zone."""

from clicklens.plans import merges, reports
from tests.compare import data_dir, spark_rows

ROOT = data_dir("sf0.001")


def test_session_zone_changes_nothing(spark, tmp_path):
    runs = {
        "cohort": lambda: reports.cohort_actions(spark, ROOT),
        "hours": lambda: reports.hourly_action_share(spark, ROOT),
        "keys": lambda: reports.ad_click_time_keys(spark, ROOT),
        "replace": lambda: merges.ad_province_top3_replace(spark, ROOT, threshold=2),
    }
    base = {k: spark_rows(f()) for k, f in runs.items()}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for k, f in runs.items():
            assert spark_rows(f()) == base[k], k
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
