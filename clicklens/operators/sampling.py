"""Time-stratified sampling of sessions and of action rows, repeatable for a seed.

Choices come from md5 of the seed and stable row content, never from
``rand()``, so the same seed and input give the same sample however the data
is partitioned.  No step ranks a whole hour in one task: session samples rank
with a literal bound (Spark trims each map partition to that bound before the
shuffle), and row draws locate their row inside hash buckets of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clicklens.functions.times import hour_start
from clicklens.operators.cohort import Cohorts, row_count
from clicklens.schemas import COHORT_COLUMNS

DEFAULT_SAMPLE_SIZE = 1000
# Rows per hash bucket when locating drawn rows of a busy hour.
DEFAULT_BUCKET_ROWS = 100_000
# Rows per slice of a bucket: only slices with drawn rows are ranked.
SLICE_ROWS = 500
# Listed sessions up to which the list is sent to every task that reads actions.
SENT_SESSIONS = 500_000


def hex60(digest: Column) -> Column:
    """A non-negative 60-bit integer from the first 15 hex digits of a digest."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def hash60(text: Column) -> Column:
    """A non-negative 60-bit integer from md5 of ``text``."""
    return hex60(F.md5(text))


def hourly_action_share(cohorts: Cohorts) -> DataFrame:
    """(task_id, hour, actions, share) for each calendar hour with cohort rows."""
    timed = cohorts.actions.withColumn("hour", hour_start(F.col("action_time")))
    hours = cohorts.totals(timed, ["hour"], actions=row_count())
    total = F.sum("actions").over(Window.partitionBy("task_id"))
    return hours.withColumn("share", F.col("actions") / total)


def hourly_session_quota(metrics: DataFrame, n: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """Largest-remainder split of min(n, S) sample slots over start hours (ties to the earlier hour)."""
    hours = metrics.groupBy("task_id", hour_start(F.col("start_time")).alias("start_hour")) \
        .agg(F.count(F.lit(1)).alias("sessions"))
    per_task = Window.partitionBy("task_id")
    total = F.sum("sessions").over(per_task)
    m = F.least(F.lit(n).cast("long"), total)
    prod = m * F.col("sessions")
    staged = hours.select("task_id", "start_hour", "sessions",
                          F.call_function("div", prod, total).alias("floor"),
                          F.pmod(prod, total).alias("rem"), m.alias("m"))
    slots = F.col("m") - F.sum("floor").over(per_task)
    order = Window.partitionBy("task_id").orderBy(F.col("rem").desc(), F.col("start_hour").asc())
    return staged.select("task_id", "start_hour", "sessions",
                         (F.col("floor") + F.when(F.row_number().over(order) <= slots, 1).otherwise(0))
                         .cast("long").alias("quota"))


def session_sample(metrics: DataFrame, n: int = DEFAULT_SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Exactly each start hour's quota of distinct sessions, uniformly chosen without replacement."""
    quota = hourly_session_quota(metrics, n).select("task_id", "start_hour", "quota")
    keyed = metrics.select("task_id", "session_id",
                           hour_start(F.col("start_time")).alias("start_hour"),
                           F.md5(F.concat(F.lit(f"{seed}:"), F.col("session_id"))).alias("__key"))
    order = Window.partitionBy("task_id", "start_hour").orderBy("__key", "session_id")
    ranked = keyed.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= n)
    return (ranked.join(quota, ["task_id", "start_hour"])
            .where(F.col("__rank") <= F.col("quota"))
            .select("task_id", "session_id", "start_hour"))


def rows_of_sessions(cohorts: Cohorts, sessions: DataFrame) -> DataFrame:
    """Cohort rows of the listed sessions, each as often as in the cohort.

    Rows of other sessions are left out where they are read, unless very many are listed.
    """
    sessions = sessions.select("task_id", "session_id").distinct().checkpoint()
    if sessions.count() <= SENT_SESSIONS:
        sessions = F.broadcast(sessions)
    listed = cohorts.actions.join(sessions, "session_id", "left_semi")
    own = cohorts.by_task(listed).join(sessions, ["task_id", "session_id"], "left_semi")
    return own.select(*COHORT_COLUMNS)


def _row_key(cols: list[str]) -> Column:
    text = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0002")) for c in cols])
    return F.md5(text)


def sample_actions_with_replacement(cohort: DataFrame, n: int = DEFAULT_SAMPLE_SIZE, seed: int = 0,
                                    bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each hour's floored quota of uniformly drawn cohort rows, with replacement.

    Rows of an hour are ordered by (bucket, row key), where the bucket is a
    hash of the row key modulo ceil(rows / bucket_rows).  Leading digits of the key
    cut a bucket into slices, which keeps that order.  A draw picks an index
    in it; slice sizes turn the index into (bucket, slice, offset), so only
    the slices holding drawn rows are shuffled and ranked.  What is sent to all
    tasks has a row for each task's hour or draw.
    """
    value_cols = [c for c in cohort.columns if c != "task_id"]
    rows = cohort.select("task_id", hour_start(F.col("action_time")).alias("hour"),
                         "session_id", "page_id", "action_time", "search_keyword",
                         _row_key(value_cols).alias("__key"))
    hours = rows.groupBy("task_id", "hour").agg(F.count(F.lit(1)).alias("rows"))
    per_task = Window.partitionBy("task_id")
    total = F.sum("rows").over(per_task)
    hours = hours.select(
        "task_id", "hour", "rows",
        F.call_function("div", F.least(F.lit(n).cast("long"), total) * F.col("rows"), total).alias("quota"),
        (F.call_function("div", F.col("rows") - 1, F.lit(bucket_rows)) + 1).alias("buckets")).checkpoint()

    slices = F.call_function("div", F.col("rows"), F.col("buckets") * SLICE_ROWS) + 1
    group = ["task_id", "hour", "bucket", "slice"]
    bucketed = (rows.join(F.broadcast(hours.select("task_id", "hour", "buckets", slices.alias("slices"))), ["task_id", "hour"])
                .withColumn("__hash", hex60(F.col("__key")))
                .withColumn("bucket", F.pmod("__hash", "buckets"))
                .withColumn("slice", F.shiftright(F.shiftright("__hash", 30) * F.col("slices"), 30))
                .drop("__hash", "buckets", "slices"))
    sizes = bucketed.groupBy(*group).agg(F.count(F.lit(1)).alias("size"))
    in_hour = Window.partitionBy("task_id", "hour").orderBy("bucket", "slice")
    starts = sizes.select(*group,
                          (F.sum("size").over(in_hour) - F.col("size")).alias("pos"))

    hour_text = F.col("hour").cast("string")
    draws = (hours.where(F.col("quota") > 0)
             .select("task_id", "hour", "rows", hour_text.alias("__hour_text"),
                     F.explode(F.sequence(F.lit(1).cast("long"), F.col("quota"))).alias("draw"))
             .select("task_id", "hour", "draw",
                     F.pmod(hash60(F.concat_ws("|", F.lit(str(seed)), F.col("task_id").cast("string"),
                                               F.col("__hour_text"), F.col("draw").cast("string"))),
                            F.col("rows")).alias("pos")))
    # Locate each draw's slice: the last one starting at or before its index.
    marks = starts.select("task_id", "hour", "pos", "bucket", "slice", F.col("pos").alias("start"),
                          F.lit(None).cast("long").alias("draw"))
    picks = draws.select("task_id", "hour", "pos", F.lit(None).cast("long").alias("bucket"),
                         F.lit(None).cast("long").alias("slice"), F.lit(None).cast("long").alias("start"), "draw")
    upto = Window.partitionBy("task_id", "hour").orderBy("pos", F.col("draw").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = (marks.unionByName(picks)
               .select("task_id", "hour", "draw", "pos",
                       F.last("bucket", ignorenulls=True).over(upto).alias("bucket"),
                       F.last("slice", ignorenulls=True).over(upto).alias("slice"),
                       F.last("start", ignorenulls=True).over(upto).alias("start"))
               .where(F.col("draw").isNotNull())
               .select(*group, "draw", (F.col("pos") - F.col("start")).alias("offset"))).checkpoint()

    in_slice = Window.partitionBy(*group).orderBy("__key")
    ranked = (bucketed.join(F.broadcast(located.select(*group).distinct()), group, "left_semi")
              .withColumn("offset", F.row_number().over(in_slice) - 1))
    return (F.broadcast(located).join(ranked, [*group, "offset"])
            .select("task_id", "hour", F.col("draw").cast("int").alias("draw"),
                    "session_id", "page_id", "action_time", "search_keyword"))
