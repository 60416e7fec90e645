import datetime as dt

from clicklens.operators import ingest, tasks
from clicklens import schemas
from tests.factories import actions, users


def test_time_rule_splits_rows_exactly(spark):
    # made-up action times, most of them deliberately malformed
    times = ["2026-03-05 01:02:03", "2026-02-30 01:02:03", "2026-3-5 01:02:03", "2026-03-05 24:00:00",
             "2026-03-05 23:59:60", "2026-03-05T01:02:03Z", None, "2026/03/05 01:02", " 2026-03-05 01:02:03",
             "2026-03-05 01:02:03.5", "2026-03-05 01:02:03"]
    raw = actions(spark, [{"action_time": t} for t in times])
    typed = ingest.typed_actions(raw).collect()
    rejects = ingest.action_rejects(raw).collect()
    assert [r.action_time for r in typed] == [dt.datetime(2026, 3, 5, 1, 2, 3)] * 2
    assert len(typed) + len(rejects) == len(times)
    assert sorted(r.reason for r in rejects) == ["bad_time"] * 8 + ["missing_time"]


def test_quality_report_counts(spark):
    raw = actions(spark, [
        {"user_id": 1}, {"user_id": 1}, {"user_id": None}, {"user_id": 9},
        {"action_time": "bad"}, {"date": "2026-03-02", "action_time": "2026-03-01 23:00:00"}])
    known = users(spark, [{"user_id": 1}])
    rows = {r.date: r for r in ingest.quality_report(raw, known).collect()}
    day1, day2 = rows["2026-03-01"], rows["2026-03-02"]
    assert (day1.rows, day1.repeated_rows, day1.null_user_rows, day1.unknown_user_rows, day1.bad_time_rows) == \
        (5, 1, 1, 1, 1)
    assert day2.late_rows == 1 and day1.late_rows == 0


def _params(spark, rows):
    df = spark.createDataFrame([(i + 1, "t", "2026-01-01 00:00:00", None, None, ty, "new", p)
                                for i, (ty, p) in enumerate(rows)], schemas.TASKS)
    return {r.task_id: r for r in tasks.task_params(df).collect()}


def test_task_param_validation(spark):
    # made-up task parameters, some deliberately malformed or incomplete
    p = _params(spark, [
        ("session", '{"ages": [20, 30], "genders": ["男"], "key_words": ["x"]}'),
        ("session", '{"ages": [25]}'),
        ("session", '{"genders": [], "cities": []}'),
        ("page", '{"page_flow": [1]}'),
        ("page", '{}'),
        ("product", '{"end_time": "2026-03-10"}'),
        ("product", '{"ages": [20, 30]'),
        ("product", None),
        ("page", '{"page_flow": [3, 5, 3], "start_time": "2026-03-01 00:00:00"}'),
        ("session", '{"ages": [20.5, 30]}'),
    ])
    assert p[1].valid and (p[1].age_lo, p[1].age_hi, p[1].genders) == (20, 30, ["男"])
    assert [p[i].valid for i in (2, 4, 5, 6, 7, 8, 10)] == [False] * 7
    assert p[3].valid and p[3].genders is None and p[3].cities is None
    assert p[9].valid and p[9].page_flow == [3, 5, 3] and p[9].start_time == dt.datetime(2026, 3, 1)
    assert p[2].age_lo is None and p[2].genders is None


def test_load_filters_rejects_unknown_and_invalid(spark):
    df = spark.createDataFrame([(1, "t", "x", None, None, "session", "new", '{"ages": [1]}')], schemas.TASKS)
    params = tasks.task_params(df)
    for task_id in (1, 2):
        try:
            tasks.load_filters(params, task_id)
        except tasks.InvalidTask:
            continue
        raise AssertionError("expected InvalidTask")
    assert tasks.load_filters(params) == []
