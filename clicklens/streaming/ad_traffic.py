"""The ad-click stream job and its standalone stateful queries.

Redeliveries are dropped by a streaming de-duplication on the message key.  It has no
time limit, so a topic partition that lags for days loses nothing and a copy that
comes days later still counts once; its state is one key per message, for which
the RocksDB state store is made.  Per-user daily counts run as native
stateful aggregations in update mode, so each micro-batch carries only the
keys it changed, with their absolute totals.

The full job (``AdTrafficSink``) needs the blacklist it writes to filter its
own later input, which a static join cannot see, so it runs as one
``foreachBatch``.  For micro-batch *b* it:

1. writes the batch's parsed clicks and rejects to batch logs;
2. adds the batch's per-user counts to the latest stored totals of the keys it
   touched and writes those absolute totals as batch *b*;
3. records users newly above the threshold with ``banned_batch = b``;
4. drops clicks of users banned in batches before *b* (a ban applies from the
   next batch on), and updates the per-city counts and minute trend the same way;
5. re-ranks every touched (date, province) from the stored totals.

Every write overwrites batch *b*'s own partition and every read looks only at
batches before *b* (or at *b* itself after it was written), so a replayed batch
rewrites identical rows and a restart from the checkpoint never double counts.
Reads of the totals are pruned to the days and hours the batch touched, and
every ``COMPACT_EVERY`` batches the committed ones are folded into a snapshot,
so a batch reads one snapshot plus a bounded tail of recent batches.

Where one table of clean clicks is wanted, ``ClickSink`` only stores each micro-batch's clicks,
which takes one short job, and ``clean_clicks`` finds from their batch ids whom a ban covers.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from clicklens.functions.times import hour_key, minute_key, wall_clock_in_zone
from clicklens.operators import ads
from clicklens.session import checkpoint_root
from clicklens.sources.store import BatchLog

USER_COUNT_KEYS = ["date", "user_id", "ad_id"]
AD_STAT_KEYS = ["date", "province", "city", "ad_id"]
TREND_KEYS = ["hour", "minute", "ad_id"]

PARSED_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()), T.StructField("log_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("ts", T.TimestampType()),
    T.StructField("province", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("ad_id", T.LongType())])
REJECT_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()), T.StructField("log_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType())])


def _count_schema(keys: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(k, t) for k, t in keys.items()] +
                        [T.StructField("click_count", T.LongType())])


USER_COUNT_SCHEMA = _count_schema({"date": T.StringType(), "user_id": T.LongType(), "ad_id": T.LongType()})
AD_STAT_SCHEMA = _count_schema({"date": T.StringType(), "province": T.StringType(), "city": T.StringType(),
                                "ad_id": T.LongType()})
TREND_SCHEMA = _count_schema({"hour": T.StringType(), "minute": T.StringType(), "ad_id": T.LongType()})
# The trend log is partitioned by the day of its hour key, so reads prune to touched days.
TREND_LOG_SCHEMA = T.StructType(TREND_SCHEMA.fields + [T.StructField("day", T.StringType())])
BAN_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("banned_batch", T.LongType())])
TOP_SCHEMA = T.StructType([T.StructField("date", T.StringType()), T.StructField("province", T.StringType()),
                           T.StructField("rank", T.IntegerType()), T.StructField("ad_id", T.LongType()),
                           T.StructField("click_count", T.LongType())])


def deduplicated(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies (same topic partition and offset), however late they come."""
    return stream.dropDuplicates(ads.MESSAGE_KEY)


def latest_totals(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest absolute total of every key in a batch log of totals."""
    return log.groupBy(*keys).agg(F.max_by("click_count", "batch_id").alias("click_count"))


def _fold_totals(keys):
    def fold(log):
        return log.groupBy(*keys).agg(F.max_by("click_count", "batch_id").alias("click_count"),
                                      F.max("batch_id").alias("batch_id"))
    return fold


def _fold_bans(log):
    return log.groupBy("user_id").agg(F.min("banned_batch").alias("banned_batch"), F.min("batch_id").alias("batch_id"))


def _latest_groups(log):
    last = F.max("batch_id").over(Window.partitionBy("date", "province"))
    return log.withColumn("__last", last).where(F.col("batch_id") == F.col("__last")).drop("__last")


@dataclass(frozen=True)
class AdTrafficStore:
    """Batch logs of the job under ``root``, and readers of the current tables."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def log(self, spark: SparkSession, name: str) -> BatchLog:
        schema, prune, derive = LOGS[name]
        return BatchLog(spark, self.path(name), schema, prune, derive)

    def parsed(self, spark: SparkSession) -> DataFrame:
        return self.log(spark, "parsed").read().drop("batch_id")

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self.log(spark, "rejects").read().drop("batch_id")

    def user_click_count(self, spark: SparkSession) -> DataFrame:
        return latest_totals(self.log(spark, "user_click_count").read(), USER_COUNT_KEYS)

    def blacklist(self, spark: SparkSession) -> DataFrame:
        bans = self.log(spark, "blacklist").read()
        return bans.groupBy("user_id").agg(F.min("banned_batch").alias("banned_batch"))

    def ad_stat(self, spark: SparkSession) -> DataFrame:
        return latest_totals(self.log(spark, "ad_stat").read(), AD_STAT_KEYS)

    def click_trend(self, spark: SparkSession) -> DataFrame:
        return latest_totals(self.log(spark, "click_trend").read(), TREND_KEYS)

    def province_top3(self, spark: SparkSession) -> DataFrame:
        """For each (date, province), the ranking written by the last batch that touched it."""
        return _latest_groups(self.log(spark, "province_top3").read()).drop("batch_id")


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.substring("hour", 1, 8))


LOGS = {
    "parsed": (PARSED_SCHEMA, None, None),
    "rejects": (REJECT_SCHEMA, None, None),
    "user_click_count": (USER_COUNT_SCHEMA, "date", None),
    "blacklist": (BAN_SCHEMA, None, None),
    "ad_stat": (AD_STAT_SCHEMA, "date", None),
    "click_trend": (TREND_LOG_SCHEMA, "day", _with_day),
    "province_top3": (TOP_SCHEMA, "date", None),
}
FOLDS = {
    "user_click_count": _fold_totals(USER_COUNT_KEYS),
    "blacklist": _fold_bans,
    "ad_stat": _fold_totals(AD_STAT_KEYS),
    "click_trend": _fold_totals(TREND_KEYS + ["day"]),
    "province_top3": _latest_groups,
}
COMPACT_EVERY = 50


def _values(df: DataFrame, col: str) -> list:
    """The days a micro-batch touches."""
    return [r[0] for r in df.select(col).distinct().collect()]


def _add_to_latest(partial: DataFrame, prior_log: DataFrame, keys: list[str]) -> DataFrame:
    prior = latest_totals(prior_log.join(partial.select(*keys), keys, "left_semi"), keys) \
        .withColumnRenamed("click_count", "__prior")
    return (partial.join(prior, keys, "left")
            .select(*keys, (F.col("click_count") + F.coalesce(F.col("__prior"), F.lit(0))).cast("long")
                    .alias("click_count")))


def _compact(store: AdTrafficStore, spark: SparkSession, names, batch_id: int, every: int) -> None:
    """Fold the committed batches (all before ``batch_id``) every ``every`` batches."""
    if every and batch_id > 0 and batch_id % every == 0:
        for name in names:
            store.log(spark, name).compact(batch_id, FOLDS[name])


class AdTrafficSink:
    """``foreachBatch`` handler of the full ad traffic job."""

    def __init__(self, store: AdTrafficStore, threshold: int = ads.DEFAULT_THRESHOLD,
                 zone: str = ads.DEFAULT_ZONE, compact_every: int = COMPACT_EVERY):
        self.store, self.threshold, self.zone, self.compact_every = store, threshold, zone, compact_every

    def _clean(self, keyed: DataFrame, logs: dict, days: list, batch_id: int) -> DataFrame:
        """Count the batch's clicks per user, record new bans, and return the clicks of users banned in no earlier batch."""
        users = _add_to_latest(ads.user_click_counts(keyed),
                               logs["user_click_count"].read(before=batch_id, only=days), USER_COUNT_KEYS)
        logs["user_click_count"].write(users, batch_id)
        banned = logs["blacklist"].read(before=batch_id).select("user_id").distinct()
        stored_users = logs["user_click_count"].read(upto=batch_id, only=days).where(F.col("batch_id") == batch_id)
        new_bans = (ads.blacklist(stored_users, self.threshold).join(banned, "user_id", "left_anti")
                    .withColumn("banned_batch", F.lit(batch_id).cast("long")))
        logs["blacklist"].write(new_bans, batch_id)
        return ads.without_blacklisted(keyed, banned)

    def _add_trend(self, clean: DataFrame, logs: dict, days: list, batch_id: int) -> None:
        trend = _add_to_latest(ads.click_trend(clean), logs["click_trend"].read(before=batch_id, only=days), TREND_KEYS)
        logs["click_trend"].write(trend, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, s = batch.sparkSession, self.store
        _compact(s, spark, FOLDS, batch_id, self.compact_every)
        logs = {name: s.log(spark, name) for name in LOGS}
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        keyed = None
        try:
            logs["rejects"].write(ads.rejected_clicks(batch, dedupe=False), batch_id)
            parsed = ads.parsed_clicks(batch, dedupe=False)
            logs["parsed"].write(parsed, batch_id)
            keyed = ads.with_time_keys(parsed, self.zone).persist(StorageLevel.MEMORY_AND_DISK)
            days = _values(keyed, "date")
            trend_days = _values(keyed.select(F.substring("hour", 1, 8).alias("day")), "day")

            clean = self._clean(keyed, logs, days, batch_id)
            stat = _add_to_latest(ads.ad_stat(clean), logs["ad_stat"].read(before=batch_id, only=days), AD_STAT_KEYS)
            logs["ad_stat"].write(stat, batch_id)
            self._add_trend(clean, logs, trend_days, batch_id)

            touched = clean.select("date", "province").distinct()
            current = latest_totals(logs["ad_stat"].read(upto=batch_id, only=days)
                                    .join(touched, ["date", "province"], "left_semi"), AD_STAT_KEYS)
            logs["province_top3"].write(ads.province_top(ads.province_rollup(current)), batch_id)
        finally:
            if keyed is not None:
                keyed.unpersist()
            batch.unpersist()


class ClickSink(AdTrafficSink):
    """``foreachBatch`` handler that keeps the parsed clicks of each batch, from which :func:`clean_clicks` applies the bans."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.log(batch.sparkSession, "parsed").write(ads.parsed_clicks(batch, dedupe=False), batch_id)


def clean_clicks(store: AdTrafficStore, spark: SparkSession, threshold: int = ads.DEFAULT_THRESHOLD,
                 zone: str = ads.DEFAULT_ZONE) -> DataFrame:
    """The stored clicks that count: those of a banned user only up to the micro-batch that banned them."""
    clicks = ads.with_time_keys(store.log(spark, "parsed").read(), zone)
    heavy = ads.user_click_counts(clicks).where(F.col("click_count") > F.lit(threshold)).select(*USER_COUNT_KEYS)
    added = clicks.join(heavy, USER_COUNT_KEYS, "left_semi").groupBy(*USER_COUNT_KEYS, "batch_id").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*USER_COUNT_KEYS).orderBy("batch_id"))
    bans = (added.withColumn("so_far", so_far).where(F.col("so_far") > F.lit(threshold))
            .groupBy("user_id").agg(F.min("batch_id").alias("banned_batch")))
    return (clicks.join(bans, "user_id", "left")
            .where(F.col("banned_batch").isNull() | (F.col("batch_id") <= F.col("banned_batch"))))


def default_store(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex}"


def start_ad_traffic(stream: DataFrame, store: AdTrafficStore, checkpoint: str,
                     threshold: int = ads.DEFAULT_THRESHOLD, zone: str = ads.DEFAULT_ZONE,
                     trigger: dict | None = None,
                     compact_every: int = COMPACT_EVERY, sink: type[AdTrafficSink] = AdTrafficSink):
    """Start the full job, or the part that ``sink`` keeps; ``trigger`` defaults to a 2-second micro-batch."""
    writer = (deduplicated(stream).writeStream
              .foreachBatch(sink(store, threshold, zone, compact_every))
              .option("checkpointLocation", checkpoint)
              .queryName(f"ad_traffic_{uuid.uuid4().hex[:8]}"))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


# -- standalone stateful queries --------------------------------------------

def start_parsed_clicks(stream: DataFrame, out: str, rejects: str, checkpoint: str,
                        trigger: dict | None = None):
    """Typed clicks and rejects to Parquet file sinks (exactly once through the sinks' commit logs)."""
    deduped = deduplicated(stream)
    trigger = trigger or {"processingTime": "2 seconds"}
    q1 = (ads.parsed_clicks(deduped, dedupe=False).writeStream.format("parquet")
          .option("path", out).option("checkpointLocation", f"{checkpoint}/parsed").trigger(**trigger).start())
    q2 = (ads.rejected_clicks(deduped, dedupe=False).writeStream.format("parquet")
          .option("path", rejects).option("checkpointLocation", f"{checkpoint}/rejects").trigger(**trigger).start())
    return [q1, q2]


def running_user_counts(stream: DataFrame, zone: str = ads.DEFAULT_ZONE) -> DataFrame:
    """Native stateful per-day user and ad counts over all accepted clicks."""
    clicks = ads.with_time_keys(ads.parsed_clicks(deduplicated(stream), dedupe=False), zone)
    return clicks.groupBy(*USER_COUNT_KEYS).agg(F.count(F.lit(1)).alias("click_count"))


class TotalsSink:
    """Writes the update-mode rows (absolute totals of changed keys) of each micro-batch to a log."""

    def __init__(self, store: AdTrafficStore, name: str, compact_every: int = COMPACT_EVERY):
        self.store, self.name, self.compact_every = store, name, compact_every

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        _compact(self.store, spark, [self.name], batch_id, self.compact_every)
        self.store.log(spark, self.name).write(updates, batch_id)


def start_user_counts(stream: DataFrame, store: AdTrafficStore, checkpoint: str, zone: str = ads.DEFAULT_ZONE,
                      trigger: dict | None = None):
    """Upsert absolute running totals each micro-batch; rejects go to their own file sink."""
    trigger = trigger or {"processingTime": "2 seconds"}
    counts = running_user_counts(stream, zone)
    q1 = (counts.writeStream.outputMode("update").foreachBatch(TotalsSink(store, "user_click_count"))
          .option("checkpointLocation", f"{checkpoint}/counts").trigger(**trigger).start())
    q2 = (ads.rejected_clicks(deduplicated(stream), dedupe=False).writeStream.format("parquet")
          .option("path", store.path("rejects_files")).option("checkpointLocation", f"{checkpoint}/rejects")
          .trigger(**trigger).start())
    return [q1, q2]


class BlacklistSink:
    """Inserts users whose updated count exceeds the threshold, once, with the batch that banned them."""

    def __init__(self, store: AdTrafficStore, threshold: int, compact_every: int = COMPACT_EVERY):
        self.store, self.threshold, self.compact_every = store, threshold, compact_every

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        _compact(self.store, spark, ["blacklist"], batch_id, self.compact_every)
        log = self.store.log(spark, "blacklist")
        earlier = log.read(before=batch_id).select("user_id")
        fresh = ads.blacklist(updates, self.threshold).join(earlier, "user_id", "left_anti") \
            .withColumn("banned_batch", F.lit(batch_id).cast("long"))
        log.write(fresh, batch_id)


def start_blacklist(stream: DataFrame, store: AdTrafficStore, checkpoint: str,
                    threshold: int = ads.DEFAULT_THRESHOLD, zone: str = ads.DEFAULT_ZONE,
                    trigger: dict | None = None):
    counts = running_user_counts(stream, zone)
    return (counts.writeStream.outputMode("update").foreachBatch(BlacklistSink(store, threshold))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def _clean_stream(stream: DataFrame, banned: DataFrame | None, zone: str) -> DataFrame:
    clicks = ads.with_time_keys(ads.parsed_clicks(deduplicated(stream), dedupe=False), zone)
    return clicks if banned is None else ads.without_blacklisted(clicks, banned.select("user_id"))


def running_ad_stat(stream: DataFrame, banned: DataFrame | None = None, zone: str = ads.DEFAULT_ZONE) -> DataFrame:
    """Native stateful per-day city and ad counts; ``banned`` is a fixed list (e.g. the stored blacklist at start)."""
    return ads.ad_stat(_clean_stream(stream, banned, zone))


def running_click_trend(stream: DataFrame, banned: DataFrame | None = None, zone: str = ads.DEFAULT_ZONE) -> DataFrame:
    """Native per-ad counts of event-time minutes; clicks count whenever they arrive."""
    clicks = ads.parsed_clicks(deduplicated(stream), dedupe=False)
    if banned is not None:
        clicks = ads.without_blacklisted(clicks, banned.select("user_id"))
    minutes = clicks.groupBy(F.window("ts", "1 minute").alias("w"), "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    local = wall_clock_in_zone(F.col("w.start"), zone)
    return minutes.select(hour_key(local).alias("hour"), minute_key(local).alias("minute"), "ad_id", "click_count")


def start_running_totals(counts: DataFrame, store: AdTrafficStore, name: str, checkpoint: str,
                         trigger: dict | None = None):
    """Run a native running count in update mode, logging each batch's changed totals under ``name``."""
    return (counts.writeStream.outputMode("update").foreachBatch(TotalsSink(store, name))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def run_to_end(queries) -> None:
    """Wait for ``availableNow`` queries to finish, raising the first failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
