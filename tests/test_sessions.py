import datetime as dt
from clicklens.operators import sampling
from clicklens.operators.cohort import Cohorts
from tests.factories import actions, users

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _metrics(spark, rows):
    return spark.createDataFrame(rows, "task_id int, session_id string, steps bigint, start_time timestamp_ntz, "
                                       "end_time timestamp_ntz, duration_s bigint")


def test_quota_largest_remainder(spark):
    rows = []
    for h, n in [(0, 5), (1, 3), (2, 2)]:
        rows += [(1, f"h{h}s{i}", 1, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h), 0) for i in range(n)]
    m = _metrics(spark, rows)
    q = sorted((r.start_hour.hour, r.quota) for r in sampling.hourly_session_quota(m, 5).collect())
    assert q == [(10, 3), (11, 1), (12, 1)]
    sample = sampling.session_sample(m, 5, seed=7)
    per_hour = sorted((r.start_hour.hour, r["count"]) for r in sample.groupBy("start_hour").count().collect())
    assert per_hour == [(10, 3), (11, 1), (12, 1)]
    ids = [r.session_id for r in sample.collect()]
    assert len(ids) == len(set(ids)) == 5
    again = sorted(r.session_id for r in sampling.session_sample(m.repartition(3), 5, seed=7).collect())
    assert again == sorted(ids)
