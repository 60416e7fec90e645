"""Batch jobs that save task-tagged result tables.

A job looks up and validates its task(s), computes every output from their
cohorts, and publishes them together as one run.  A re-run replaces all
rows of the tasks it ran; a failed one leaves the earlier rows in place.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clicklens.functions.buckets import SHARE_COLUMNS
from clicklens.operators import categories, ingest, pages, products, sampling, sessions
from clicklens.operators.tasks import TaskFilter
from clicklens.plans import reports
from clicklens.schemas import ACTION_COLUMNS
from clicklens.session import checkpoint_root
from clicklens.sources import tables
from clicklens.sources.store import TaskRuns

SESSION_AGGR_STAT_COLUMNS = ["task_id", "session_count"] + SHARE_COLUMNS


def results_root(spark: SparkSession, out: str | None) -> str:
    return out.rstrip("/") if out else f"{checkpoint_root(spark)}/results"


def _saved(spark: SparkSession, folder: str, name: str, rows: DataFrame, filters: list) -> DataFrame:
    """Publish one table as a run of its tasks and return what is saved."""
    ids, runs = [f.task_id for f in filters], TaskRuns(spark, folder)
    runs.publish({name: rows}, ids)
    return runs.read(name, rows.schema, ids)


def session_analysis_job(spark: SparkSession, root: str, task_id: int | None = None, out: str | None = None,
                         n: int = sampling.DEFAULT_SAMPLE_SIZE, seed: int = reports.DEFAULT_SEED) -> DataFrame:
    """Session analysis of one task (or every valid session task), saved as five task-tagged tables.

    Returns the saved ``session_aggr_stat`` rows of the tasks run.
    """
    filters = reports.task_filters(spark, root, task_id, None if task_id is not None else "session", strict=True)
    if not filters:
        return reports.session_aggr_stat(spark, root, task_type="session")
    return analyse_sessions(spark, root, filters, out, n, seed)


def analyse_sessions(spark: SparkSession, root: str, filters: list[TaskFilter], out: str | None = None,
                     n: int = sampling.DEFAULT_SAMPLE_SIZE, seed: int = reports.DEFAULT_SEED) -> DataFrame:
    """Run the session analysis of the given tasks in one pass and save it; see :func:`session_analysis_job`."""
    out, ids = results_root(spark, out), [f.task_id for f in filters]
    cohorts = reports.task_cohorts(spark, root, filters)
    metrics = sessions.session_metrics(cohorts).persist(StorageLevel.MEMORY_AND_DISK)
    detail = None
    try:
        stat = sessions.session_shares(metrics, key_rows=reports.task_id_rows(spark, filters))
        detail = sampling.rows_of_sessions(cohorts, sampling.session_sample(metrics, n, seed)).persist(StorageLevel.MEMORY_AND_DISK)
        top = categories.top_categories(categories.category_funnel(cohorts)).checkpoint()
        top_sessions = categories.top_category_sessions(categories.category_session_clicks(cohorts, top), top)
        saved = {"session_aggr_stat": stat.select(*SESSION_AGGR_STAT_COLUMNS), "session_random_extract": sessions.summary_of_rows(detail),
                 "session_detail": detail, "top10_category": top, "top10_category_session": top_sessions}
        runs = TaskRuns(spark, f"{out}/session_analysis")
        runs.publish(saved, ids)
    finally:
        if detail is not None:
            detail.unpersist()
        metrics.unpersist()
    return runs.read("session_aggr_stat", saved["session_aggr_stat"].schema, ids)


def page_conversion_job(spark: SparkSession, root: str, task_id: int | None = None,
                        out: str | None = None) -> DataFrame:
    """Packed page conversion rates of one page task (or every valid page task), saved by task."""
    filters = reports.task_filters(spark, root, task_id, None if task_id is not None else "page", need_flow=True,
                                   strict=True)
    if not filters:
        return reports.page_conversion_all_tasks(spark, root)
    return convert_pages(spark, root, filters, out)


def convert_pages(spark: SparkSession, root: str, filters: list[TaskFilter], out: str | None = None) -> DataFrame:
    """Save the packed page conversion rates of the given tasks, which have page flows."""
    out = results_root(spark, out)
    cohorts = reports.task_cohorts(spark, root, filters)
    packed = pages.packed_convert_rate(pages.split_convert_rate(
        pages.page_views(cohorts, pages.flow_steps(spark, filters))))
    return _saved(spark, f"{out}/page_conversion", "page_split_convert_rate", packed.select("task_id", "convert_rate"), filters)


HOT_PRODUCT_COLUMNS = ["task_id", "area", "area_level", "product_id", "city_names", "click_count",
                       "product_name", "product_status"]


def hot_products_job(spark: SparkSession, root: str, task_id: int | None = None,
                     out: str | None = None) -> DataFrame:
    """Top 3 products per sales area of one product task (or every valid one), saved by task."""
    filters = reports.task_filters(spark, root, task_id, None if task_id is not None else "product", strict=True)
    if not filters:
        return reports.hot_products_all_tasks(spark, root)
    return rank_products(spark, root, filters, out)


def rank_products(spark: SparkSession, root: str, filters: list[TaskFilter], out: str | None = None) -> DataFrame:
    """Save the top 3 products per sales area of the given tasks."""
    out = results_root(spark, out)
    prods = tables.products(spark, root)
    top = products.area_top_products(reports.area_clicks(spark, root, filters), prods)
    found = products.hot_products(top, prods).select(*HOT_PRODUCT_COLUMNS)
    return _saved(spark, f"{out}/hot_products", "hot_products", found, filters)


def actions_ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type the raw actions, save them partitioned by arrival day, and quarantine bad times.

    Returns the saved typed table.
    """
    out = results_root(spark, out)
    raw = tables.raw_actions(spark, root)
    typed = ingest.typed_actions(raw)
    ingest.write_typed_actions(typed, f"{out}/user_visit_action")
    ingest.action_rejects(raw).write.mode("overwrite").parquet(f"{out}/action_rejects")
    return spark.read.schema(typed.schema).parquet(f"{out}/user_visit_action").select(*ACTION_COLUMNS)
