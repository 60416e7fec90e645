"""Ad-click operators, written once for batch and streaming DataFrames.

A raw message is ``epoch_ms province city user_id ad_id`` separated by runs of
blanks or tabs.  Parsing, time keys and the per-key counts are plain column
expressions and aggregations, so the same functions serve a table of the log
and each micro-batch of the stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from clicklens.functions.times import day_key, hour_key, minute_key, wall_clock_in_zone
from clicklens.schemas import AD_CLICK_COLUMNS

DEFAULT_THRESHOLD = 100
DEFAULT_ZONE = "UTC"
MESSAGE_KEY = ["topic_partition", "log_offset"]
TOP_ADS = 3

_INT = r"^[+-]?[0-9]+$"
# The most milliseconds, before or after 1970, that a timestamp can hold.
MAX_EPOCH_MS = 9_223_372_036_854_775


def _fields(value: Column) -> Column:
    stripped = F.regexp_replace(value, r"^[ \t]+|[ \t]+$", "")
    return F.split(stripped, r"[ \t]+")


def _as_long(text: Column) -> Column:
    return F.when(text.rlike(_INT), text.try_cast("long"))


def with_parsed_fields(log: DataFrame) -> DataFrame:
    """Adds the struct ``__m`` of typed fields and ``reason`` (null for an accepted line).

    The line is split once, by a one-row generator: filters on the fields stay
    above it, so they read the split result instead of repeating the split.
    """
    split = log.select("*", F.inline(F.array(F.struct(_fields(F.col("value")).alias("__parts")))))
    parts = F.col("__parts")
    ms, user, ad = _as_long(F.get(parts, 0)), _as_long(F.get(parts, 3)), _as_long(F.get(parts, 4))
    reason = (F.when(parts.isNull() | (F.size(parts) < 5), F.lit("too_few_fields"))
              .when(ms.isNull() | ~ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.lit("bad_time"))
              .when(user.isNull(), F.lit("bad_user"))
              .when(ad.isNull(), F.lit("bad_ad")))
    fields = F.struct(ms.alias("ms"), F.get(parts, 1).alias("province"), F.get(parts, 2).alias("city"),
                      user.alias("user_id"), ad.alias("ad_id"), reason.alias("reason"))
    return split.withColumn("__m", fields).drop("__parts")


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per (topic_partition, log_offset).

    Redeliveries are identical copies of the whole row, so a hash
    de-duplication over all columns keeps exactly one per message key.
    """
    return log.distinct()


def parsed_clicks(log: DataFrame, dedupe: bool = True) -> DataFrame:
    src = distinct_messages(log) if dedupe else log
    staged = with_parsed_fields(src).where(F.col("__m.reason").isNull())
    return staged.select("topic_partition", "log_offset", "received_at",
                         F.timestamp_millis(F.col("__m.ms")).alias("ts"),
                         F.col("__m.province").alias("province"), F.col("__m.city").alias("city"),
                         F.col("__m.user_id").alias("user_id"), F.col("__m.ad_id").alias("ad_id"))


def rejected_clicks(log: DataFrame, dedupe: bool = True) -> DataFrame:
    src = distinct_messages(log) if dedupe else log
    return (with_parsed_fields(src).where(F.col("__m.reason").isNotNull())
            .select("topic_partition", "log_offset", "received_at", "value", F.col("__m.reason").alias("reason")))


def with_time_keys(clicks: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Adds ``date`` (yyyyMMdd), ``hour`` (yyyyMMddHH) and ``minute`` (mm) of ``ts`` in ``zone``."""
    local = wall_clock_in_zone(F.col("ts"), zone)
    return clicks.select("*", day_key(local).alias("date"), hour_key(local).alias("hour"),
                         minute_key(local).alias("minute"))


def user_click_counts(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("date", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def blacklist(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with more than ``threshold`` clicks on one ad on one day."""
    return counts.where(F.col("click_count") > F.lit(threshold)).select("user_id").distinct()


def without_blacklisted(clicks: DataFrame, banned: DataFrame) -> DataFrame:
    return clicks.join(banned.select("user_id"), "user_id", "left_anti")


def ad_stat(clean_keyed: DataFrame) -> DataFrame:
    return clean_keyed.groupBy("date", "province", "city", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def province_rollup(stat: DataFrame) -> DataFrame:
    return stat.groupBy("date", "province", "ad_id").agg(F.sum("click_count").cast("long").alias("click_count"))


def province_top(rollup: DataFrame, n: int = TOP_ADS) -> DataFrame:
    """The n most clicked ads per (date, province), ties to the lower ad id."""
    order = Window.partitionBy("date", "province").orderBy(F.col("click_count").desc(), F.col("ad_id").asc())
    return (rollup.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("date", "province", "rank", "ad_id", "click_count"))


def province_top_all_days(rollup: DataFrame, n: int = TOP_ADS) -> DataFrame:
    """Days compete: the n largest (date, ad) totals per province."""
    order = Window.partitionBy("province").orderBy(F.col("click_count").desc(), F.col("date").asc(),
                                                   F.col("ad_id").asc())
    return (rollup.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("province", "rank", "date", "ad_id", "click_count"))


def click_trend(clean_keyed: DataFrame) -> DataFrame:
    return clean_keyed.groupBy("hour", "minute", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def sliding_window_totals(clicks: DataFrame, length_minutes: int = 60) -> DataFrame:
    """Clicks per ad in every ``length_minutes`` window advanced by one minute, windows [start, end).

    Clicks are first counted per ad and event minute; each minute total is then
    added to the ``length_minutes`` windows containing it, so the expansion
    works on minute totals, not on every click.  Equals grouping by
    ``window(ts, length, '1 minute')``; windows without clicks have no row.
    """
    minute = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("ts")) / 60) * 60)
    return windows_of_minutes(clicks.groupBy("ad_id", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n")), length_minutes)


def windows_of_minutes(totals: DataFrame, length_minutes: int = 60) -> DataFrame:
    """The sliding windows from the clicks ``n`` of every ad and ``minute``."""
    starts = totals.select("ad_id", "n", F.explode(F.sequence(F.lit(0), F.lit(length_minutes - 1))).alias("k"),
                           "minute")
    starts = starts.select("ad_id", "n", (F.col("minute") - F.make_dt_interval(mins=F.col("k"))).alias("window_start"))
    return (starts.groupBy("window_start", "ad_id").agg(F.sum("n").cast("long").alias("click_count"))
            .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {length_minutes} MINUTES"))
                    .alias("window_end"), "ad_id", "click_count"))


def clicks_before(clicks: DataFrame, as_of: dt.datetime, minutes: int = 60) -> DataFrame:
    """Clicks with ``ts`` in [as_of − minutes, as_of); ``as_of`` is an aware or UTC instant."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    start = as_of - dt.timedelta(minutes=minutes)
    return clicks.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(as_of)))


def ad_click_columns(df: DataFrame) -> DataFrame:
    return df.select(*AD_CLICK_COLUMNS)
