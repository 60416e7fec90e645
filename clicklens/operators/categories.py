"""Category rankings: clicks, the click-order-pay funnel, top 10 and their top sessions.

The funnel is one aggregation: each action row is exploded into the
(category, kind) pairs it contributes — its clicked category, and each distinct
id of its order and pay lists — and counted by kind.  Top-k steps use a
row_number with a literal bound, which Spark trims per map partition before
the shuffle, so a category clicked by millions of sessions still ranks cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clicklens.functions.idlists import id_set
from clicklens.operators.cohort import Cohorts, row_count

TOP_CATEGORIES = 10
TOP_SESSIONS = 10


def _clicks(cohorts: Cohorts) -> DataFrame:
    return cohorts.actions.where("click_category_id is not null").withColumnRenamed("click_category_id", "category_id")


def category_clicks(cohorts: Cohorts) -> DataFrame:
    return cohorts.totals(_clicks(cohorts), ["category_id"], click_count=row_count())


def category_funnel(cohorts: Cohorts) -> DataFrame:
    """(task_id, category_id, click/order/pay counts) for every clicked category."""
    pair = "array<struct<category_id:bigint,kind:string>>"

    def tagged(ids, kind):
        pairs = F.transform(ids, lambda i: F.struct(i.alias("category_id"), F.lit(kind).alias("kind")))
        return F.coalesce(pairs, F.array().cast(pair))

    clicked = F.when(F.col("click_category_id").isNotNull(), F.array("click_category_id"))
    pairs = F.concat(tagged(clicked, "c"), tagged(id_set(F.col("order_category_ids")), "o"),
                     tagged(id_set(F.col("pay_category_ids")), "p"))

    def counted(kind):
        return F.count_if(F.col("kind") == kind), F.sum

    found = cohorts.totals(cohorts.actions.select("*", F.inline(pairs)), ["category_id"], click_count=counted("c"),
                           order_count=counted("o"), pay_count=counted("p"))
    return found.where("click_count > 0")


def top_categories(funnel: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    order = Window.partitionBy("task_id").orderBy(
        F.col("click_count").desc(), F.col("order_count").desc(), F.col("pay_count").desc(),
        F.col("category_id").asc())
    return (funnel.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("task_id", "rank", "category_id", "click_count", "order_count", "pay_count"))


def category_session_clicks(cohorts: Cohorts, top: DataFrame | None = None) -> DataFrame:
    """Clicks per task, category and session, of all categories or those that lead in some task.

    Clicks on other categories are left out where they are read, so ``top`` should be stored.
    """
    clicks = _clicks(cohorts)
    if top is not None:
        clicks = clicks.join(F.broadcast(top.select("category_id").distinct()), "category_id", "left_semi")
    return cohorts.totals(clicks, ["category_id", "session_id"], click_count=row_count())


def top_category_sessions(session_clicks: DataFrame, top: DataFrame, n: int = TOP_SESSIONS) -> DataFrame:
    """The n sessions clicking each top category most, ties to the lower session id."""
    leaders = session_clicks.join(top.select("task_id", "category_id"), ["task_id", "category_id"], "left_semi")
    order = Window.partitionBy("task_id", "category_id").orderBy(F.col("click_count").desc(),
                                                                 F.col("session_id").asc())
    return (leaders.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("task_id", "category_id", "rank", "session_id", "click_count"))
