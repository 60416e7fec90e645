"""Draws with replacement: the distributed locator must pick exactly the rows a brute-force index gives."""


import hashlib

import pytest

from clicklens.operators import sampling
from clicklens.operators.cohort import Cohorts
from clicklens.operators.tasks import TaskFilter
from clicklens.plans import reports
from clicklens.plans.reference import reference_sql
from tests.compare import data_dir, duck, duck_rows, spark_rows
from tests.factories import actions, users


@pytest.mark.parametrize("bucket_rows", [1, 7, 100000])
def test_draws_match_brute_force_index(spark, bucket_rows):
    root = data_dir("sf0.001")
    got = spark_rows(reports.sample_actions_with_replacement(spark, root, n=300, seed=3, bucket_rows=bucket_rows))
    want = duck_rows(duck(root), reference_sql("sample_actions_with_replacement", n=300, seed=3,
                                               bucket_rows=bucket_rows))
    assert got == want and len(got) > 0


def test_draw_counts_follow_floored_quotas(spark):
    root = data_dir("sf0.001")
    acts = reports.cohort_actions(spark, root, 6)
    draws = sampling.sample_actions_with_replacement(acts, n=100, seed=1, bucket_rows=5)
    hours = reports.hourly_action_share(spark, root, 6).collect()
    total = sum(h.actions for h in hours)
    m = min(100, total)
    expected = {h.hour: m * h.actions // total for h in hours if m * h.actions // total > 0}
    got = {r.hour: r["count"] for r in draws.groupBy("hour").count().collect()}
    assert got == expected


@pytest.mark.parametrize("bucket_rows", [700, 100000])
def test_only_slices_with_draws_are_ranked(spark, bucket_rows):
    """An hour of many rows: the draws are those of its whole order, whatever the slices."""
    columns = {"session_id": "cast(id as string)", "page_id": "id", "action_time": "timestamp_ntz'2026-03-01 10:00:00'", "search_keyword": "''"}
    rows = spark.range(5000).selectExpr("1 as task_id", *[f"{value} as {name}" for name, value in columns.items()])
    draws = sampling.sample_actions_with_replacement(rows, n=40, seed=1, bucket_rows=bucket_rows)
    found = {r.draw: r.page_id for r in draws.collect()}
    digest = lambda text: hashlib.md5(text.encode()).hexdigest()
    keys = [(digest("\x01".join([str(i), str(i), "2026-03-01 10:00:00", ""])), i) for i in range(5000)]
    order = sorted(keys, key=lambda one: (int(one[0][:15], 16) % ((5000 - 1) // bucket_rows + 1), one[0]))
    wanted = {draw: order[int(digest(f"1|1|2026-03-01 10:00:00|{draw}")[:15], 16) % 5000][1] for draw in range(1, 41)}
    assert found == wanted
    plan = draws._jdf.queryExecution().optimizedPlan().toString()
    assert "slice" in plan and "LeftSemi" in plan


@pytest.mark.parametrize("sent", [0, sampling.SENT_SESSIONS])
def test_other_sessions_are_left_out_before_users_are_joined(spark, monkeypatch, sent):
    monkeypatch.setattr(sampling, "SENT_SESSIONS", sent)
    acts = actions(spark, [{"session_id": "a"}, {"session_id": "a"}, {"session_id": "b"}])
    cohorts = Cohorts(acts, users(spark, [{}]), [TaskFilter(1), TaskFilter(2)])
    found = sampling.rows_of_sessions(cohorts, spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "task_id int, session_id string"))
    assert sorted((r.task_id, r.session_id) for r in found.collect()) == [(1, "a"), (1, "a"), (2, "b")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.rindex("Join LeftSemi")
