"""Which ad a user clicked last before an order or a payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clicklens.functions.times import wall_clock_in_zone


def last_click_attribution(clicks: DataFrame, actions: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per ad its clicks, and the orders and payments whose user clicked it last; ad null for those without a click.

    ``action_time`` is read in ``zone``; repeated action rows count once, and of clicks at one instant the
    smallest ad counts.  A user's events are searched day by day, with the last click of earlier days carried
    in, so a very active user is never one task's work.
    """
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("action_time"))
    bought = (actions.where("order_product_ids is not null or pay_product_ids is not null").distinct()
              .groupBy("user_id", utc.alias("at"))
              .agg(F.count("order_product_ids").alias("orders"), F.count("pay_product_ids").alias("payments")))
    clicked = (clicks.groupBy("user_id", wall_clock_in_zone(F.col("ts"), "UTC").alias("at"))
               .agg(F.min("ad_id").alias("ad_id")))
    click = F.when(F.col("ad_id").isNotNull(), F.struct("at", "ad_id"))
    events = (clicked.unionByName(bought, allowMissingColumns=True)
              .select("user_id", F.to_date("at").alias("day"), "at", "orders", "payments", click.alias("click")))

    def latest(column: str, window) -> Column:
        return F.max(column).over(window)

    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("user_id", "day").agg(F.max("click").alias("last"))
               .select("user_id", "day", latest("last", earlier_days).alias("carried")))
    so_far = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    credited = (events.withColumn("today", latest("click", so_far)).where("orders is not null")
                .join(carried, ["user_id", "day"], "left")
                .select(F.coalesce("today", "carried")["ad_id"].alias("ad_id"), "orders", "payments"))
    per_ad = clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return (per_ad.unionByName(credited, allowMissingColumns=True).groupBy("ad_id")
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("clicks", "orders", "payments")]))
