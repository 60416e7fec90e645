"""Declared schemas of the input tables and column lists shared by operators.

Nothing is inferred from data: every table is read with the schema below, all
columns nullable, so a dirty file fails loudly instead of drifting types.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_ACTIONS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sex", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

CITIES = T.StructType([
    T.StructField("city_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

TASKS = T.StructType([
    T.StructField("task_id", T.IntegerType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("finish_time", T.StringType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("task_status", T.StringType()),
    T.StructField("task_param", T.StringType()),
])

AD_CLICK_LOG = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

# Action columns after the time is typed; the order of the saved table.
ACTION_COLUMNS = [f.name for f in RAW_ACTIONS.fields]

# Cohort rows carry the task id and every action column but the arrival day.
COHORT_COLUMNS = ["task_id"] + [c for c in ACTION_COLUMNS if c != "date"]

AD_CLICK_COLUMNS = ["topic_partition", "log_offset", "received_at", "ts",
                    "province", "city", "user_id", "ad_id"]
