"""Merges of fresh ad results into stored tables, published as whole new versions.

Each entry point builds the stored table from the log up to a cutoff, derives
the update from the messages at or after it, merges, and publishes the merged
table as the next version only once it is fully written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from clicklens.functions.times import ntz_literal
from clicklens.operators import ads
from clicklens.session import checkpoint_root
from clicklens.sources import tables
from clicklens.sources.store import VersionedTable, insert_if_absent, replace_groups, upsert


def store_root(spark: SparkSession, name: str, store: str | None) -> str:
    return store.rstrip("/") if store else f"{checkpoint_root(spark)}/stores/{name}-{uuid.uuid4().hex}"


def midpoint_cutoff(log: DataFrame) -> dt.datetime:
    """The whole second halfway between the first and last arrival, as a wall-clock time."""
    row = log.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if row["lo"] is None:
        return dt.datetime(1970, 1, 1)
    mid = row["lo"] + (row["hi"] - row["lo"]) // 2
    return mid.replace(microsecond=0)


def _split(log: DataFrame, cutoff: dt.datetime):
    before = log.where(F.col("received_at") < ntz_literal(cutoff))
    after = log.where(F.col("received_at") >= ntz_literal(cutoff))
    return before, after


def _counts(log):
    return ads.user_click_counts(ads.with_time_keys(ads.parsed_clicks(log)))


def _top3(log, threshold):
    keyed = ads.with_time_keys(ads.parsed_clicks(log))
    clean = ads.without_blacklisted(keyed, ads.blacklist(ads.user_click_counts(keyed), threshold))
    return ads.province_top(ads.province_rollup(ads.ad_stat(clean)))


def ad_counts_upsert(spark: SparkSession, root: str, cutoff: dt.datetime | None = None,
                     store: str | None = None) -> DataFrame:
    log = tables.ad_click_log(spark, root)
    cutoff = cutoff or midpoint_cutoff(log)
    before, after = _split(log, cutoff)
    keys = ["date", "user_id", "ad_id"]
    touched = ads.with_time_keys(ads.parsed_clicks(after)).select(*keys).distinct()
    update = _counts(log).join(touched, keys, "left_semi")
    stored = _counts(before)
    table = VersionedTable(spark, store_root(spark, "ad_user_click_count", store), stored.schema)
    table.publish(stored)
    table.publish(upsert(table.current(), update, keys))
    return table.current()


def ad_blacklist_merge(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                       cutoff: dt.datetime | None = None, store: str | None = None) -> DataFrame:
    log = tables.ad_click_log(spark, root)
    cutoff = cutoff or midpoint_cutoff(log)
    before, _ = _split(log, cutoff)
    stored = ads.blacklist(_counts(before), threshold)
    fresh = ads.blacklist(_counts(log), threshold)
    table = VersionedTable(spark, store_root(spark, "ad_blacklist", store), stored.schema)
    table.publish(stored)
    table.publish(insert_if_absent(table.current(), fresh, ["user_id"]))
    return table.current()


def ad_province_top3_replace(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                             cutoff: dt.datetime | None = None, store: str | None = None) -> DataFrame:
    log = tables.ad_click_log(spark, root)
    cutoff = cutoff or midpoint_cutoff(log)
    before, after = _split(log, cutoff)
    groups = ["date", "province"]
    touched = ads.with_time_keys(ads.parsed_clicks(after)).select(*groups).distinct()
    fresh = _top3(log, threshold).join(touched, groups, "left_semi")
    stored = _top3(before, threshold)
    table = VersionedTable(spark, store_root(spark, "ad_province_top3", store), stored.schema)
    table.publish(stored)
    table.publish(replace_groups(table.current(), fresh, groups, touched))
    return table.current()
