"""Products that users ordered but have not paid for, to remind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clicklens.functions.idlists import id_set


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Per user and product the orders later than the user's last payment for it, with the first and last of them.

    A payment settles all earlier orders of its product and those of the same second, in any
    session.  Repeated rows count once, an id counts once a row, and rows without a user are left out.
    Orders and payments are summed per second before they are compared.
    """
    rows = (actions.where("user_id is not null and (order_product_ids is not null or pay_product_ids is not null)").distinct()
            .select("user_id", "action_time", id_set(F.col("order_product_ids")).alias("ordered"), id_set(F.col("pay_product_ids")).alias("paid")))
    products = F.explode(F.array_union(F.coalesce("ordered", F.array().cast("array<bigint>")),
                                       F.coalesce("paid", F.array().cast("array<bigint>")))).alias("product_id")
    events = (rows.select("*", products)
              .groupBy("user_id", "product_id", "action_time")
              .agg(F.count_if(F.array_contains("ordered", F.col("product_id"))).alias("orders"),
                   F.max(F.when(F.array_contains("paid", F.col("product_id")), F.col("action_time"))).alias("paid_at")))
    last_paid = F.max("paid_at").over(Window.partitionBy("user_id", "product_id"))
    unpaid = (events.withColumn("last_paid", last_paid)
              .where((F.col("orders") > 0) & (F.col("last_paid").isNull() | (F.col("action_time") > F.col("last_paid")))))
    return unpaid.groupBy("user_id", "product_id").agg(
        F.sum("orders").alias("orders"), F.min("action_time").alias("first_ordered_at"), F.max("action_time").alias("last_ordered_at"))
