"""Run the analysis tasks that wait in the task table, or one by its id.

``python -m clicklens.plans.task_runner ROOT [--task-id N] [--out FOLDER]`` does so from a
shell or as the file given to ``spark-submit``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections import Counter
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, functions as F

from clicklens.operators.tasks import TaskFilter, task_params
from clicklens.plans import jobs
from clicklens.session import build_session
from clicklens.sources import tables
from clicklens.sources.store import TaskRuns

RUNNERS = {"session": jobs.analyse_sessions, "page": jobs.convert_pages, "product": jobs.rank_products}
WAITING = "new"
RESULT = "task_id int, task_type string, outcome string, result_rows bigint"
STATUS = "task_id int, task_status string, start_time timestamp, finish_time timestamp"

log = logging.getLogger(__name__)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _run_together(run: Callable[[list[TaskFilter]], DataFrame], filters: list[TaskFilter]) -> dict[int, int]:
    """Number of result rows of each task that succeeds.

    All tasks share one pass over the actions; if it fails, each is tried on its own,
    so that a task that can't be run doesn't stop the others.
    """
    try:
        counts = run(filters).groupBy("task_id").count().collect()
        return {one.task_id: 0 for one in filters} | {row["task_id"]: row["count"] for row in counts}
    except PySparkException:
        log.exception("tasks %s failed", [one.task_id for one in filters])
        if len(filters) == 1:
            return {}
        return {task: rows for one in filters for task, rows in _run_together(run, [one]).items()}


def run_tasks(spark: SparkSession, root: str, task_id: int | None = None, out: str | None = None) -> DataFrame:
    """Run every task whose status is ``new``, or only ``task_id`` whatever its status, each with the job of its type.

    Returns ``task_id``, ``task_type``, ``outcome`` and ``result_rows`` for each task run, and
    saves its status, start and finish time as the table ``task_status`` below ``out``.
    Tasks with invalid parameters or of an unknown type fail and save no results.
    """
    selected = F.col("task_status") == WAITING if task_id is None else F.col("task_id") == task_id
    tasks = task_params(tables.tasks(spark, root).where(selected)).orderBy("task_id").collect()
    out = jobs.results_root(spark, out)
    rows, times = {}, {}
    for kind, runner in RUNNERS.items():
        filters = [TaskFilter.from_row(task) for task in tasks if task["valid"] and task["task_type"] == kind]
        if filters:
            start = _now()
            rows |= _run_together(lambda some, runner=runner: runner(spark, root, some, out), filters)
            times |= {one.task_id: (start, _now()) for one in filters}
    outcome = {task["task_id"]: "finished" if task["task_id"] in rows else "failed" for task in tasks}
    log.info("tasks run: %s", dict(Counter(outcome.values())))
    if tasks:
        never = (_now(),) * 2
        status = [(number, ended, *times.get(number, never)) for number, ended in outcome.items()]
        TaskRuns(spark, f"{out}/task_status").publish({"task_status": spark.createDataFrame(status, STATUS)}, list(outcome))
    result = [(task["task_id"], task["task_type"], outcome[task["task_id"]], rows.get(task["task_id"], 0)) for task in tasks]
    return spark.createDataFrame(result, RESULT)


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the waiting analysis tasks, or one by its id.")
    parser.add_argument("root", help="folder of the input tables")
    parser.add_argument("--task-id", type=int, help="run only this task, whatever its status")
    parser.add_argument("--out", help="folder of the saved results (default: below spark.checkpoint.dir)")
    given = parser.parse_args(arguments)
    run_tasks(build_session(), given.root, given.task_id, given.out).show(1000, truncate=False)


if __name__ == "__main__":
    main()
