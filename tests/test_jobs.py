"""Saved job outputs: every table is written per task, and a re-run replaces only that task's rows."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clicklens.operators.tasks import TaskFilter
from clicklens.plans import jobs, reports, task_runner
from clicklens.schemas import TASKS
from clicklens.sources.store import TaskRuns
from tests.compare import data_dir, spark_rows

ROOT = data_dir("sf0.001")


def _reorder(df, cols):
    return spark_rows(df.select(*cols))


def test_session_job_saves_every_table_and_reruns_cleanly(spark, tmp_path):
    out = str(tmp_path / "results")
    jobs.session_analysis_job(spark, ROOT, task_id=1, out=out)
    first = spark_rows(jobs.session_analysis_job(spark, ROOT, task_id=4, out=out))
    again = spark_rows(jobs.session_analysis_job(spark, ROOT, task_id=4, out=out))
    assert first == again == spark_rows(reports.session_aggr_stat(spark, ROOT, 4))
    runs = TaskRuns(spark, f"{out}/session_analysis")
    saved = runs.read("session_aggr_stat", reports.session_aggr_stat(spark, ROOT, 4).schema)
    assert sorted(r.task_id for r in saved.collect()) == [1, 4]
    checks = {
        "session_random_extract": reports.session_random_extract(spark, ROOT, 4),
        "session_detail": reports.session_detail(spark, ROOT, 4),
        "top10_category": reports.top10_category(spark, ROOT, 4),
        "top10_category_session": reports.top10_category_session(spark, ROOT, 4),
    }
    for name, expected in checks.items():
        stored = runs.read(name, expected.schema, [4])
        assert _reorder(stored, expected.columns) == spark_rows(expected), name


def test_unknown_or_invalid_task_raises(spark, tmp_path):
    from clicklens.operators.tasks import InvalidTask
    for task_id in (2, 999):
        try:
            jobs.session_analysis_job(spark, ROOT, task_id=task_id, out=str(tmp_path / "r"))
        except InvalidTask:
            continue
        raise AssertionError(f"task {task_id} should be refused")


def test_reports_give_no_rows_for_unknown_or_invalid_tasks(spark):
    for fn in (reports.user_cohort, reports.cohort_actions, reports.session_aggr_stat,
               reports.page_split_convert_rate, reports.area_top3_products):
        for task_id in (2, 999):
            assert fn(spark, ROOT, task_id=task_id).count() == 0


def test_a_run_replaces_all_rows_of_its_tasks_or_none(spark, tmp_path):
    runs = TaskRuns(spark, str(tmp_path / "runs"))
    one = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "task_id int, name string")
    rows = lambda: {(r.task_id, r.name) for r in runs.read("names", one.schema).collect()}
    runs.publish({"names": one.limit(0)}, [1])
    assert rows() == set()
    runs.publish({"names": one}, [1, 2])
    # a run that stops before its tasks are listed
    one.withColumn("name", F.lit("half")).write.parquet(f"{runs.root}/run=00000003-stopped/names")
    assert rows() == {(1, "a"), (1, "b"), (2, "c")}
    runs.publish({"names": one.limit(0)}, [1])
    assert rows() == {(2, "c")}
    assert [folder.rsplit("run=")[1][:8] for folder in runs.replaced()] == ["00000001"]


def test_runs_that_start_together_both_keep_their_rows(spark, tmp_path):
    runs = [TaskRuns(spark, str(tmp_path / "runs")) for _ in range(4)]
    together = Barrier(len(runs))

    def publish(task_id):
        rows = spark.range(3).select(F.lit(task_id).alias("task_id"), "id")
        listed = runs[task_id].published
        # every run looks at what is published before any has written
        runs[task_id].published = lambda: (listed(), together.wait(60))[0]
        runs[task_id].publish({"ids": rows}, [task_id])

    with ThreadPoolExecutor(len(runs)) as pool:
        list(pool.map(publish, range(len(runs))))
    saved = TaskRuns(spark, str(tmp_path / "runs")).read("ids", spark.range(1).select(F.lit(1).alias("task_id"), "id").schema)
    assert sorted(map(tuple, saved.collect())) == [(task, n) for task in range(4) for n in range(3)]


def waiting_tasks(spark, folder):
    """A copy of the small tables with a few tasks made up for the test."""
    for name in ("user_visit_action", "user_info", "city_info", "product_info"):
        (folder / f"{name}.parquet").symlink_to(f"{ROOT}/{name}.parquet")
    rows = [(1, "session", "new", "{}"), (2, "page", "new", '{"page_flow": [1, 2, 3]}'), (3, "product", "new", "{"),
            (4, "product", "new", '{"start_time": "2031-01-01 00:00:00"}'), (5, "other", "new", "{}"),
            (6, "session", "finished", "{}"), (7, "page", "new", "{}")]
    tasks = [(n, f"task {n}", "2026-03-01 00:00:00", None, None, kind, status, param) for n, kind, status, param in rows]
    spark.createDataFrame(tasks, TASKS).write.parquet(str(folder / "task.parquet"))
    return str(folder)


def test_waiting_tasks_run_and_bad_ones_fail_alone(spark, tmp_path):
    root, out = waiting_tasks(spark, tmp_path), str(tmp_path / "out")
    expected = [(1, "session", "finished", 1), (2, "page", "finished", 1), (3, "product", "failed", 0),
                (4, "product", "finished", 0), (5, "other", "failed", 0), (7, "page", "failed", 0)]
    assert sorted(map(tuple, task_runner.run_tasks(spark, root, out=out).collect())) == expected
    assert list(map(tuple, task_runner.run_tasks(spark, root, task_id=6, out=out).collect())) == [(6, "session", "finished", 1)]
    assert task_runner.run_tasks(spark, root, task_id=99, out=out).count() == 0
    stat = TaskRuns(spark, f"{out}/session_analysis").read("session_aggr_stat", reports.session_aggr_stat(spark, root, 1).schema)
    assert sorted(row.task_id for row in stat.collect()) == [1, 6]
    status = TaskRuns(spark, f"{out}/task_status").read("task_status", spark.createDataFrame([], task_runner.STATUS).schema).collect()
    assert {row.task_id: row.task_status for row in status} == {n: end for n, _, end, _ in expected} | {6: "finished"}
    assert all(row.start_time <= row.finish_time for row in status)


def test_a_task_that_breaks_does_not_stop_the_others(spark):
    def breaks(filters):
        if any(one.task_id == 4 for one in filters):
            raise AnalysisException("made up for the test")
        return spark.createDataFrame([(one.task_id,) for one in filters], "task_id int")

    assert task_runner._run_together(breaks, [TaskFilter(3), TaskFilter(4), TaskFilter(5)]) == {3: 1, 5: 1}
