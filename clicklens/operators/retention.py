"""How cohort users come back on the days after their first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def retention(user_days: DataFrame) -> DataFrame:
    """From each task's users and their active days: per task and first day, the users active again ``days_after`` days later and their share.

    Day 0 is the first day itself; days on which nobody returned have no row.
    """
    days = (user_days.groupBy("task_id", "user_id")
            .agg(F.collect_set("day").alias("days"))
            .select("task_id", F.array_min("days").alias("first_day"), F.explode("days").alias("day")))
    active = (days.groupBy("task_id", "first_day", F.date_diff("day", "first_day").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # every user is active on day 0, the largest count of the group
    users = F.max("active_users").over(Window.partitionBy("task_id", "first_day"))
    return (active.withColumn("users", users)
            .select("task_id", "first_day", "days_after", "users", "active_users",
                    (F.col("active_users") / F.col("users")).alias("share")))
