"""Read the input tables of a warehouse folder with their declared schemas.

A warehouse folder holds one Parquet table per name (``<root>/<name>.parquet``,
a file or a folder of part files).  Readers return lazy DataFrames, so filters
and column selections made later still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read one table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def raw_actions(spark: SparkSession, root: str) -> DataFrame:
    """Page actions exactly as stored: times and days are still text."""
    return read_table(spark, root, "user_visit_action", schemas.RAW_ACTIONS)


def users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_info", schemas.USERS)


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_info", schemas.PRODUCTS)


def cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_info", schemas.CITIES)


def tasks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task", schemas.TASKS)


def ad_click_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_click_log", schemas.AD_CLICK_LOG)
