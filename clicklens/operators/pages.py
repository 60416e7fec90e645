"""Page-flow conversion: views of each flow page and the ratio between adjacent pages.

"Conversion" here is a ratio of page totals along the flow; it ignores
sessions and order and may exceed 1.  The flow table is tiny (one row per flow
position), so views are counted only for flow pages and then attached to
positions; a page listed twice gets a row at each position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clicklens.functions.rounding import rate_text, rate_value
from clicklens.operators.cohort import Cohorts, row_count
from clicklens.operators.tasks import TaskFilter


def flow_steps(spark: SparkSession, filters: list[TaskFilter]) -> DataFrame:
    """(task_id, step, page_id), step 1 for the first flow page."""
    rows = [(f.task_id, i + 1, p) for f in filters if f.page_flow for i, p in enumerate(f.page_flow)]
    return spark.createDataFrame(rows, "task_id int, step int, page_id bigint")


def page_views(cohorts: Cohorts, steps: DataFrame) -> DataFrame:
    flow_rows = cohorts.actions.join(steps.select("page_id"), "page_id", "left_semi")
    counted = cohorts.totals(flow_rows, ["page_id"], views=row_count())
    return (steps.join(counted, ["task_id", "page_id"], "left")
            .select("task_id", "step", "page_id", F.coalesce(F.col("views"), F.lit(0)).cast("long").alias("views")))


def split_convert_rate(views: DataFrame) -> DataFrame:
    """(task_id, step, from_page, to_page, from_views, to_views, rate) per adjacent pair."""
    nxt = Window.partitionBy("task_id").orderBy("step")
    pairs = views.select("task_id", "step", F.col("page_id").alias("from_page"),
                         F.col("views").alias("from_views"),
                         F.lead("page_id").over(nxt).alias("to_page"),
                         F.lead("views").over(nxt).alias("to_views"))
    pairs = pairs.where(F.col("to_page").isNotNull())
    return pairs.select("task_id", "step", "from_page", "to_page", "from_views", "to_views",
                        rate_value(F.col("to_views"), F.col("from_views")).alias("rate"))


def packed_convert_rate(rates: DataFrame) -> DataFrame:
    """One row per task: `from_to=rate` items in step order joined by '|'."""
    item = F.concat(F.col("from_page").cast("string"), F.lit("_"), F.col("to_page").cast("string"),
                    F.lit("="), rate_text(F.col("to_views"), F.col("from_views")))
    return (rates.groupBy("task_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("step"), item.alias("item")))).alias("items"))
            .select("task_id", F.array_join(F.transform("items", lambda x: x["item"]), "|").alias("convert_rate")))


def sessions_in_order(cohorts: Cohorts, steps: DataFrame) -> DataFrame:
    """(task_id, step, sessions): sessions that view the flow's pages up to ``step`` one after another.

    Each page must be viewed strictly later than the one before; others may come between.  A session is
    reduced to its different times on flow pages before it is followed in one row.
    """
    viewed = cohorts.actions.join(steps.select("page_id"), "page_id", "left_semi")
    times = cohorts.sequences(viewed, ["action_time", "page_id"])
    flows = (steps.groupBy("task_id").agg(F.array_sort(F.collect_list(F.struct("step", "page_id"))).alias("flow"))
             .select("task_id", F.col("flow.page_id").alias("flow")))
    start = F.struct(F.lit(0).alias("reached"), F.lit(None).cast("timestamp_ntz").alias("at"))

    def follow(state, view):
        is_next = F.get("flow", state["reached"]) == view["page_id"]
        is_later = state["at"].isNull() | (view["action_time"] > state["at"])
        onward = F.struct((state["reached"] + 1).alias("reached"), view["action_time"].alias("at"))
        return F.when(is_next & is_later, onward).otherwise(state)

    reached = times.join(F.broadcast(flows), "task_id").select("task_id", F.aggregate("found", start, follow)["reached"].alias("reached"))
    return (reached.where("reached > 0").select("task_id", F.explode(F.sequence(F.lit(1), "reached")).alias("step"))
            .groupBy("task_id", "step").agg(F.count(F.lit(1)).alias("sessions")))


def session_funnel(rates: DataFrame, reached: DataFrame) -> DataFrame:
    """Per adjacent pair of flow pages the sessions that reach them in order, next to the ratio of page totals."""
    before = reached.withColumnRenamed("sessions", "from_sessions")
    after = reached.select("task_id", (F.col("step") - 1).alias("step"), F.col("sessions").alias("to_sessions"))
    counts = rates.join(before, ["task_id", "step"], "left").join(after, ["task_id", "step"], "left").fillna(
        0, ["from_sessions", "to_sessions"])
    return counts.select("task_id", "step", "from_page", "to_page", "from_sessions", "to_sessions",
                         rate_value(F.col("to_sessions"), F.col("from_sessions")).alias("session_rate"),
                         F.col("rate").alias("page_rate"))
