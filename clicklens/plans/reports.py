"""Report entry points: each reads the tables of a warehouse folder and returns one DataFrame.

Every function takes ``(spark, root)`` where ``root`` holds the input tables
(``user_visit_action``, ``user_info``, ``product_info``, ``city_info``,
``task``, ``ad_click_log``).  Task reports take an optional ``task_id``: a
named task must exist and be valid, and with none given the report runs for
every valid task in one pass, its rows tagged with ``task_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from clicklens.operators import ads, attribution, categories, cohort, ingest, pages, products, retention, sampling, searches, sessions, together, unpaid
from clicklens.operators.tasks import TaskFilter, load_filters, task_params as decode_tasks
from clicklens.sources import tables

DEFAULT_SEED = 42


# -- shared building blocks -------------------------------------------------

def task_filters(spark: SparkSession, root: str, task_id: int | None = None, task_type: str | None = None,
                 need_flow: bool = False, strict: bool = False) -> list[TaskFilter]:
    """The selected valid tasks; a named task that is unknown or invalid selects none (or raises when ``strict``)."""
    return load_filters(decode_tasks(tables.tasks(spark, root)), task_id, task_type, need_flow, strict)


def task_id_rows(spark: SparkSession, filters: list[TaskFilter]) -> DataFrame:
    """The selected task ids as a small table, so empty cohorts still get their rows."""
    return spark.createDataFrame([(f.task_id,) for f in filters], "task_id int")


def task_cohorts(spark: SparkSession, root: str, filters: list[TaskFilter], **kw) -> cohort.Cohorts:
    """The cohorts of the given tasks, read from ``root`` (no rows when no task is selected)."""
    return cohort.Cohorts(tables.raw_actions(spark, root), tables.users(spark, root), filters, **kw)


def cohorts_of_task(spark: SparkSession, root: str, task_id: int | None) -> cohort.Cohorts:
    """The cohort of one task, or of every valid one."""
    return task_cohorts(spark, root, task_filters(spark, root, task_id))


# -- ingest and dimensions --------------------------------------------------

def actions_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.typed_actions(tables.raw_actions(spark, root))


def action_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ingest.action_rejects(tables.raw_actions(spark, root))


def action_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quality_report(tables.raw_actions(spark, root), tables.users(spark, root))


def task_params(spark: SparkSession, root: str) -> DataFrame:
    return decode_tasks(tables.tasks(spark, root))


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return products.product_catalog(tables.products(spark, root))


def city_area_levels(spark: SparkSession, root: str) -> DataFrame:
    return products.city_area_levels(tables.cities(spark, root))


# -- cohorts ----------------------------------------------------------------

def user_cohort(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return cohort.user_cohort(tables.users(spark, root), task_filters(spark, root, task_id))


def cohort_actions(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return cohorts_of_task(spark, root, task_id).rows()


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    filters = task_filters(spark, root)
    matched = cohort.user_cohort(tables.users(spark, root), filters)
    return cohort.cohort_sizes(task_cohorts(spark, root, filters), task_id_rows(spark, filters), matched)


def cohort_retention(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    """Share of each task's cohort users who are active again on each day after their first."""
    cohorts = cohorts_of_task(spark, root, task_id)
    days = cohorts.actions.withColumn("day", F.to_date("action_time"))
    return retention.retention(cohorts.totals(days, ["user_id", "day"]))


def search_term_report(spark: SparkSession, root: str) -> DataFrame:
    """Searches per term, and the sessions in which a product click or an order follows."""
    return searches.search_terms(actions_ingest(spark, root))


def product_also_clicked(spark: SparkSession, root: str) -> DataFrame:
    """The ten products most closely tied to each product by being clicked in the same sessions."""
    return together.also_clicked(actions_ingest(spark, root), tables.products(spark, root))


def unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """The products that each user ordered but has not paid for."""
    return unpaid.unpaid_orders(actions_ingest(spark, root))


# -- sessions ---------------------------------------------------------------

def session_metrics(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return sessions.session_metrics(cohorts_of_task(spark, root, task_id))


def session_duration_buckets(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    filters = task_filters(spark, root, task_id)
    metrics = sessions.session_metrics(task_cohorts(spark, root, filters))
    return sessions.duration_buckets(metrics, task_id_rows(spark, filters))


def session_step_buckets(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    filters = task_filters(spark, root, task_id)
    metrics = sessions.session_metrics(task_cohorts(spark, root, filters))
    return sessions.step_buckets(metrics, task_id_rows(spark, filters))


def session_aggr_stat(spark: SparkSession, root: str, task_id: int | None = None,
                      task_type: str | None = None) -> DataFrame:
    filters = task_filters(spark, root, task_id, task_type)
    metrics = sessions.session_metrics(task_cohorts(spark, root, filters))
    return sessions.session_shares(metrics, key_rows=task_id_rows(spark, filters))


def session_aggr_stat_all_tasks(spark: SparkSession, root: str) -> DataFrame:
    return session_aggr_stat(spark, root, task_type="session")


def daily_session_stat(spark: SparkSession, root: str) -> DataFrame:
    return sessions.daily_session_shares(actions_ingest(spark, root))


def session_summary(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return sessions.session_summary(cohorts_of_task(spark, root, task_id))


def hourly_action_share(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return sampling.hourly_action_share(cohorts_of_task(spark, root, task_id))


def hourly_session_quota(spark: SparkSession, root: str, task_id: int | None = None,
                         n: int = sampling.DEFAULT_SAMPLE_SIZE) -> DataFrame:
    return sampling.hourly_session_quota(sessions.session_metrics(cohorts_of_task(spark, root, task_id)), n)


def session_sample(spark: SparkSession, root: str, task_id: int | None = None,
                   n: int = sampling.DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.session_sample(sessions.session_metrics(cohorts_of_task(spark, root, task_id)), n, seed)


def session_random_extract(spark: SparkSession, root: str, task_id: int | None = None,
                           n: int = sampling.DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    return sessions.summary_of_rows(session_detail(spark, root, task_id, n, seed))


def session_detail(spark: SparkSession, root: str, task_id: int | None = None,
                   n: int = sampling.DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    cohorts = cohorts_of_task(spark, root, task_id)
    sample = sampling.session_sample(sessions.session_metrics(cohorts), n, seed)
    return sampling.rows_of_sessions(cohorts, sample)


def sample_actions_with_replacement(spark: SparkSession, root: str, task_id: int | None = None,
                                    n: int = sampling.DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED,
                                    bucket_rows: int = sampling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    acts = cohort_actions(spark, root, task_id)
    return sampling.sample_actions_with_replacement(acts, n, seed, bucket_rows)


# -- categories -------------------------------------------------------------

def category_clicks(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return categories.category_clicks(cohorts_of_task(spark, root, task_id))


def category_funnel(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return categories.category_funnel(cohorts_of_task(spark, root, task_id))


def top10_category(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return categories.top_categories(categories.category_funnel(cohorts_of_task(spark, root, task_id)))


def category_session_clicks(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return categories.category_session_clicks(cohorts_of_task(spark, root, task_id))


def _top_sessions(cohorts: cohort.Cohorts) -> DataFrame:
    # the funnel needs no sessions, so only clicks on the leading categories are shuffled session by session
    top = categories.top_categories(categories.category_funnel(cohorts)).checkpoint()
    return categories.top_category_sessions(categories.category_session_clicks(cohorts, top), top)


def top10_category_session(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return _top_sessions(cohorts_of_task(spark, root, task_id))


def top_session_detail(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    cohorts = cohorts_of_task(spark, root, task_id)
    return sampling.rows_of_sessions(cohorts, _top_sessions(cohorts))


# -- pages ------------------------------------------------------------------

def _page_views(spark, root, task_id, task_type=None):
    filters = task_filters(spark, root, task_id, task_type, need_flow=True)
    return pages.page_views(task_cohorts(spark, root, filters), pages.flow_steps(spark, filters))


def page_views_in_flow(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return _page_views(spark, root, task_id)


def page_split_convert_rate(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return pages.split_convert_rate(_page_views(spark, root, task_id))


def session_funnel_by_order(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    """Conversion along each task's page flow within sessions, next to the ratio of page totals."""
    filters = task_filters(spark, root, task_id, need_flow=True)
    cohorts, steps = task_cohorts(spark, root, filters), pages.flow_steps(spark, filters)
    return pages.session_funnel(pages.split_convert_rate(pages.page_views(cohorts, steps)),
                                pages.sessions_in_order(cohorts, steps))


def page_convert_rate_packed(spark: SparkSession, root: str, task_id: int | None = None,
                             task_type: str | None = "page") -> DataFrame:
    return pages.packed_convert_rate(pages.split_convert_rate(_page_views(spark, root, task_id, task_type)))


def page_conversion_all_tasks(spark: SparkSession, root: str) -> DataFrame:
    return page_convert_rate_packed(spark, root, None, "page")


# -- hot products -----------------------------------------------------------

def area_clicks(spark: SparkSession, root: str, filters: list[TaskFilter]) -> DataFrame:
    """Clicks per area and product within each task's time range; user filters do not apply."""
    cohorts = task_cohorts(spark, root, filters, user_filters=False, carry=("city",))
    clicks = cohorts.actions.where("click_product_id is not null").withColumnRenamed("click_product_id", "product_id")
    per_city = cohorts.by_period(clicks, ["city", "product_id"], F.count(F.lit(1)).alias("clicks"))
    return products.area_product_clicks(per_city, tables.cities(spark, root), cohorts)


def area_product_clicks(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    return area_clicks(spark, root, task_filters(spark, root, task_id))


def area_top3_products(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    top = products.area_top_products(area_clicks(spark, root, task_filters(spark, root, task_id)),
                                     tables.products(spark, root))
    return top.select("task_id", "area", "rank", "product_id", "click_count")


def hot_products(spark: SparkSession, root: str, task_id: int | None = None,
                 task_type: str | None = "product") -> DataFrame:
    filters = task_filters(spark, root, task_id, task_type)
    prods = tables.products(spark, root)
    top = products.area_top_products(area_clicks(spark, root, filters), prods)
    return products.hot_products(top, prods)


def hot_products_all_tasks(spark: SparkSession, root: str) -> DataFrame:
    return hot_products(spark, root, None, "product")


# -- ad clicks (batch) ------------------------------------------------------

def _log(spark, root):
    return tables.ad_click_log(spark, root)


def ad_clicks_parsed(spark: SparkSession, root: str) -> DataFrame:
    return ads.parsed_clicks(_log(spark, root))


def ad_click_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ads.rejected_clicks(_log(spark, root))


def ad_click_time_keys(spark: SparkSession, root: str, zone: str = ads.DEFAULT_ZONE) -> DataFrame:
    keyed = ads.with_time_keys(ads.parsed_clicks(_log(spark, root)), zone)
    return keyed.select("topic_partition", "log_offset", "date", "hour", "minute")


def _keyed(spark, root, zone=ads.DEFAULT_ZONE, log=None):
    return ads.with_time_keys(ads.parsed_clicks(_log(spark, root) if log is None else log), zone)


def ad_user_click_count(spark: SparkSession, root: str) -> DataFrame:
    return ads.user_click_counts(_keyed(spark, root))


def ad_blacklist(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.blacklist(ads.user_click_counts(_keyed(spark, root)), threshold)


def _clean_keyed(spark, root, threshold, log=None):
    keyed = _keyed(spark, root, log=log)
    banned = ads.blacklist(ads.user_click_counts(keyed), threshold)
    return ads.without_blacklisted(keyed, banned)


def ad_clean_clicks(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.ad_click_columns(_clean_keyed(spark, root, threshold))


def ad_stat(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.ad_stat(_clean_keyed(spark, root, threshold))


def ad_province_rollup(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.province_rollup(ads.ad_stat(_clean_keyed(spark, root, threshold)))


def ad_province_top3(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.province_top(ads.province_rollup(ads.ad_stat(_clean_keyed(spark, root, threshold))))


def ad_province_top3_all_days(spark: SparkSession, root: str,
                              threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.province_top_all_days(ads.province_rollup(ads.ad_stat(_clean_keyed(spark, root, threshold))))


def ad_click_trend(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.click_trend(_clean_keyed(spark, root, threshold))


def ad_click_trend_windows(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                           length_minutes: int = 60) -> DataFrame:
    """Clean clicks per ad in every 60-minute event-time window advanced each minute."""
    return ads.sliding_window_totals(_clean_keyed(spark, root, threshold), length_minutes)


def ad_order_attribution(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                         zone: str = ads.DEFAULT_ZONE) -> DataFrame:
    """Orders and payments per ad that their user clicked last."""
    return attribution.last_click_attribution(_clean_keyed(spark, root, threshold), actions_ingest(spark, root), zone)


def latest_click_minute(clicks: DataFrame) -> dt.datetime | None:
    """The whole minute just after the last click (UTC), or None without clicks."""
    last = clicks.agg(F.max(F.unix_micros("ts")).alias("m")).first()["m"]
    if last is None:
        return None
    minute = last // 60_000_000 + 1
    return dt.datetime.fromtimestamp(minute * 60, tz=dt.timezone.utc)


def ad_click_last_hour(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                       as_of: dt.datetime | None = None) -> DataFrame:
    clean = _clean_keyed(spark, root, threshold)
    if as_of is None:
        as_of = latest_click_minute(clean)
        if as_of is None:
            return ads.click_trend(clean)
    return ads.click_trend(ads.clicks_before(clean, as_of))


# Sketch size 2^14 registers: about 0.8% relative error once a group is large; small groups are
# held as exact hash lists, so their counts are exact up to rare hash collisions.
HLL_LG_K = 14


def _distinct_estimate(col: str, lg_k: int = HLL_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_daily_active_users(spark: SparkSession, root: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct users per action day, from mergeable HLL sketches."""
    typed = actions_ingest(spark, root)
    return (typed.groupBy(F.to_date("action_time").alias("day"))
            .agg(_distinct_estimate("user_id", lg_k).alias("users_estimate")))


def approx_daily_sessions(spark: SparkSession, root: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct sessions per action day (a session crossing midnight counts on both days)."""
    typed = actions_ingest(spark, root)
    return (typed.groupBy(F.to_date("action_time").alias("day"))
            .agg(_distinct_estimate("session_id", lg_k).alias("sessions_estimate")))


def approx_ad_unique_users(spark: SparkSession, root: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct clicking users per day and ad, banned users included."""
    return (_keyed(spark, root).groupBy("date", "ad_id")
            .agg(_distinct_estimate("user_id", lg_k).alias("users_estimate")))
