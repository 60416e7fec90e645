"""Typing and quarantine of raw page actions, and a per-day data quality report.

An action row is kept when its ``action_time`` is exactly ``yyyy-MM-dd HH:mm:ss``
and a real calendar time; every other row goes to the quarantine with a reason,
so the two outputs together hold every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clicklens.functions.times import is_wall_clock, parse_wall_clock, wall_clock_of_valid
from clicklens.schemas import ACTION_COLUMNS

MISSING_TIME = "missing_time"
BAD_TIME = "bad_time"

_TS = "__action_ts"


def typed_actions(raw: DataFrame) -> DataFrame:
    """Rows with a valid time; ``date`` becomes a DATE and ``action_time`` a TIMESTAMP_NTZ."""
    parsed = raw.where(is_wall_clock(F.col("action_time"))) \
        .withColumn(_TS, wall_clock_of_valid(F.col("action_time")))
    cols = []
    for name in ACTION_COLUMNS:
        if name == "date":
            cols.append(F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"))
        elif name == "action_time":
            cols.append(F.col(_TS).alias("action_time"))
        else:
            cols.append(F.col(name))
    return parsed.select(*cols)


def action_rejects(raw: DataFrame) -> DataFrame:
    """Rows whose time is missing or malformed, unchanged, with the reason."""
    parsed = raw.where(~is_wall_clock(F.col("action_time")))
    reason = F.when(F.col("action_time").isNull(), F.lit(MISSING_TIME)).otherwise(F.lit(BAD_TIME))
    return parsed.select(*ACTION_COLUMNS, reason.alias("reason"))


def write_typed_actions(typed: DataFrame, path: str) -> None:
    """Save typed actions partitioned by arrival day, replacing the folder's content."""
    typed.write.mode("overwrite").partitionBy("date").parquet(path)


def quality_report(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Per arrival day: rows, repeated copies, null and unknown users, bad times and late rows.

    One shuffle groups identical rows (nulls equal), which gives the repeat
    count; the other flags depend only on row content, so they are weighted by
    each group's size and folded per (day, user) before the user lookup.
    """
    ts = parse_wall_clock(F.col("action_time"))
    grouped = raw.groupBy(*ACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flagged = grouped.select(
        "date", "user_id", "copies",
        F.when(ts.isNull(), F.col("copies")).otherwise(0).alias("bad"),
        F.when(F.to_date(ts) < F.try_to_date(F.col("date"), "yyyy-MM-dd"), F.col("copies"))
         .otherwise(0).alias("late"),
    )
    per_user = flagged.groupBy("date", "user_id").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.sum("bad").alias("bad_time_rows"),
        F.sum("late").alias("late_rows"),
    )
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct() \
        .withColumn("__known", F.lit(True))
    joined = per_user.join(known, "user_id", "left")
    return joined.groupBy("date").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("repeated_rows").cast("long").alias("repeated_rows"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("rows")).otherwise(0)).cast("long").alias("null_user_rows"),
        F.sum(F.when(F.col("user_id").isNotNull() & F.col("__known").isNull(), F.col("rows")).otherwise(0))
         .cast("long").alias("unknown_user_rows"),
        F.sum("bad_time_rows").cast("long").alias("bad_time_rows"),
        F.sum("late_rows").cast("long").alias("late_rows"),
    )
