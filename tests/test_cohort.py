import datetime as dt

from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.operators import cohort
from clicklens.operators.tasks import TaskFilter
from tests.factories import actions, users


def test_filters_bounds_lists_and_unknown_users(spark):
    people = users(spark, [
        {"user_id": 1, "age": 20, "city": "O'Hara", "sex": "男"},
        {"user_id": 2, "age": 30, "city": "B", "sex": "女"},
        {"user_id": 3, "age": None, "city": "B", "sex": "男"},
        {"user_id": 4, "age": 31, "city": None, "sex": None},
    ])
    f = [TaskFilter(1, age_lo=20, age_hi=30), TaskFilter(2, cities=("O'Hara",)), TaskFilter(3),
         TaskFilter(4, genders=("男",), cities=("B",))]
    got = sorted((r.task_id, r.user_id) for r in cohort.user_cohort(people, f).collect())
    assert got == [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (3, 3), (3, 4), (4, 3)]


def test_time_bounds_inclusive_and_unknown_users_dropped(spark):
    acts = actions(spark, [
        {"user_id": 1, "action_time": "2026-03-01 00:00:00"},
        {"user_id": 1, "action_time": "2026-03-01 23:59:59"},
        {"user_id": 1, "action_time": "2026-03-02 00:00:00"},
        {"user_id": 7, "action_time": "2026-03-01 12:00:00"},
        {"user_id": None, "action_time": "2026-03-01 12:00:00"},
        {"user_id": 1, "action_time": "2026-03-01 12:00:00"},
        {"user_id": 1, "action_time": "2026-03-01 12:00:00"},
    ])
    people = users(spark, [{"user_id": 1}])
    f = [TaskFilter(1, start_time=dt.datetime(2026, 3, 1), end_time=dt.datetime(2026, 3, 1, 23, 59, 59)),
         TaskFilter(2)]
    rows = cohort.Cohorts(acts, people, f).rows().collect()
    assert sorted(r.task_id for r in rows) == [1, 1, 1, 1, 2, 2, 2, 2, 2]


def test_time_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "user_visit_action.parquet")
    actions(spark, [{"user_id": 1}]).write.parquet(path)
    from clicklens.sources import tables
    raw = tables.read_table(spark, str(tmp_path), "user_visit_action")
    df = cohort.Cohorts(raw, users(spark, [{"user_id": 1}]), [TaskFilter(1, start_time=dt.datetime(2026, 3, 1))]).rows()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(action_time,2026-03-01 00:00:00)" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_totals_of_many_overlapping_ranges_equal_a_count_per_task(spark):
    start = dt.datetime(2026, 3, 1)
    times = [start + dt.timedelta(minutes=17 * i) for i in range(200)]
    acts = actions(spark, [{"user_id": i % 3, "action_time": str(t), "page_id": i % 2} for i, t in enumerate(times)])
    people = users(spark, [{"user_id": 0, "age": 20}, {"user_id": 1, "age": 30}, {"user_id": 2, "age": None}])
    filters = [TaskFilter(n, age_lo=25 if n % 2 else None, age_hi=40 if n % 2 else None,
                          start_time=None if n % 7 == 0 else start + dt.timedelta(minutes=17 * n),
                          end_time=None if n % 5 == 0 else start + dt.timedelta(minutes=17 * 2 * n)) for n in range(60)]
    cohorts = cohort.Cohorts(acts, people, filters)
    got = {(r.task_id, r.page_id): r.n for r in cohorts.totals(cohorts.actions, ["page_id"], n=cohort.row_count()).collect()}
    want = {}
    for f in filters:
        for i, t in enumerate(times):
            in_range = (f.start_time is None or t >= f.start_time) and (f.end_time is None or t <= f.end_time)
            if in_range and (f.age_lo is None or i % 3 == 1):
                want[f.task_id, i % 2] = want.get((f.task_id, i % 2), 0) + 1
    assert got == want


def test_plan_size_does_not_grow_with_the_tasks(spark):
    def size(n):
        filters = [TaskFilter(i, cities=(f"c{i}",), start_time=dt.datetime(2026, 3, 1) + dt.timedelta(hours=i)) for i in range(n)]
        cohorts = cohort.Cohorts(actions(spark, [{}]), users(spark, [{}]), filters)
        plan = cohorts.totals(cohorts.actions, ["page_id"], n=cohort.row_count())._jdf.queryExecution().analyzed()
        return plan.treeString().count("\n")
    assert size(2) == size(2000)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sessions_are_counted_before_their_users_are_joined(spark):
    cohorts = cohort.Cohorts(actions(spark, [{}]), users(spark, [{}]), [TaskFilter(1)])
    plan = _plan(cohorts.totals(cohorts.actions, ["session_id"], n=cohort.row_count()))
    assert "Aggregate" in plan[plan.index("Join Inner"):]


def test_a_session_of_several_users_has_only_the_rows_of_the_tasks_own_users(spark):
    acts = actions(spark, [{"user_id": 1}, {"user_id": 1}, {"user_id": 2}, {"user_id": 3}])
    people = users(spark, [{"user_id": 1, "age": 20}, {"user_id": 2, "age": 40}])
    cohorts = cohort.Cohorts(acts, people, [TaskFilter(1, age_lo=10, age_hi=30), TaskFilter(2)])
    got = cohorts.totals(cohorts.actions, ["session_id"], n=cohort.row_count()).collect()
    assert {(r.task_id, r.session_id): r.n for r in got} == {(1, "s1"): 2, (2, "s1"): 3}


def test_gathered_rows_are_shuffled_once_for_all_tasks(spark):
    acts = actions(spark, [{"user_id": 1, "page_id": 5}] * 2 + [{"user_id": 2, "page_id": 5}, {"user_id": 2, "page_id": 6}])
    people = users(spark, [{"user_id": 1, "age": 20}, {"user_id": 2, "age": 40}])
    cohorts = cohort.Cohorts(acts, people, [TaskFilter(1, age_lo=10, age_hi=30), TaskFilter(2)])
    found = cohorts.gathered(cohorts.by_period(cohorts.actions, ["page_id"], F.count(F.lit(1)).alias("n")), ["page_id"])
    assert {(r.task_id, r.page_id): sum(part.n for part in r.parts) for r in found.collect()} == {(1, 5): 2, (2, 5): 3, (2, 6): 1}


def test_area_clicks_are_copied_to_tasks_after_the_last_grouping(spark, tmp_path):
    from clicklens.plans import reports
    cities = spark.createDataFrame([(1, "B", "north")], schemas.CITIES)
    for name, rows in {"user_visit_action": actions(spark, [{}]), "user_info": users(spark, [{}]), "city_info": cities}.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    plan = _plan(reports.area_clicks(spark, str(tmp_path), [TaskFilter(1), TaskFilter(2)]))
    assert "Aggregate" not in plan[:plan.index("Generate")]
