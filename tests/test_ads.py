import datetime as dt

from pyspark.sql import functions as F

from clicklens.operators import ads
from clicklens.sources.store import VersionedTable, insert_if_absent, replace_groups, upsert
from tests.factories import log

MS = 1772359200000  # 2026-03-01 10:00:00 UTC


def test_parse_and_reject_lines(spark):
    # made-up raw messages covering each malformed shape
    lines = [f"{MS}\t北省\t南城\t5\t7", f"{MS} 北省 南城 5 7 extra", f"{MS} 北省 南城 5", f"NaN 北省 南城 5 7",
             f"  {MS}  北省  南城  5  7 ", "", f"{MS} 北省 南城 u5 7", f"{MS} 北省 南城 5 x"]
    df = log(spark, lines)
    ok = ads.parsed_clicks(df).orderBy("log_offset").collect()
    bad = {r.log_offset: r.reason for r in ads.rejected_clicks(df).collect()}
    assert [r.log_offset for r in ok] == [0, 1, 4]
    assert ok[0].ts == dt.datetime(2026, 3, 1, 10, 0) and ok[0].province == "北省" and ok[0].ad_id == 7
    assert bad == {2: "too_few_fields", 3: "bad_time", 5: "too_few_fields", 6: "bad_user", 7: "bad_ad"}


def test_redelivered_copies_count_once(spark):
    df = log(spark, [f"{MS} p c 1 1"] * 1)
    both = df.unionByName(df)
    assert ads.parsed_clicks(both).count() == 1


def test_time_keys_follow_the_zone(spark):
    df = log(spark, [f"{MS + 14 * 3600 * 1000} p c 1 1"])
    utc = ads.with_time_keys(ads.parsed_clicks(df)).first()
    sh = ads.with_time_keys(ads.parsed_clicks(df), "Asia/Shanghai").first()
    assert (utc.date, utc.hour, utc.minute) == ("20260302", "2026030200", "00")
    assert (sh.date, sh.hour) == ("20260302", "2026030208")


def test_threshold_is_strict_and_per_ad(spark):
    lines = [f"{MS + i} p c 1 9" for i in range(3)] + [f"{MS + i} p c 2 {ad}" for ad in (1, 2) for i in range(2)]
    keyed = ads.with_time_keys(ads.parsed_clicks(log(spark, lines)))
    banned = [r.user_id for r in ads.blacklist(ads.user_click_counts(keyed), 2).collect()]
    assert banned == [1]


def test_trend_counts_full_event_minutes(spark):
    lines = [f"{MS + 1000} p c 1 1", f"{MS + 59000} p c 1 1", f"{MS + 60000} p c 1 1"]
    keyed = ads.with_time_keys(ads.parsed_clicks(log(spark, lines)))
    got = {r.minute: r.click_count for r in ads.click_trend(keyed).collect()}
    assert got == {"00": 2, "01": 1}
    last = ads.click_trend(ads.clicks_before(keyed, dt.datetime(2026, 3, 1, 10, 1, tzinfo=dt.timezone.utc)))
    assert {r.minute: r.click_count for r in last.collect()} == {"00": 2}


def test_daily_top3_replaces_displaced_leaders(spark, tmp_path):
    cols = "date string, province string, rank int, ad_id bigint, click_count bigint"
    stored = spark.createDataFrame([("d1", "p", 1, 1, 9), ("d1", "p", 2, 2, 8), ("d1", "p", 3, 3, 7),
                                    ("d2", "p", 1, 1, 5)], cols)
    fresh = spark.createDataFrame([("d1", "p", 1, 1, 9), ("d1", "p", 2, 2, 8), ("d1", "p", 3, 4, 8)], cols)
    table = VersionedTable(spark, str(tmp_path / "top3"), stored.schema)
    table.publish(stored)
    table.publish(replace_groups(table.current(), fresh, ["date", "province"]))
    rows = sorted((r.date, r.ad_id) for r in table.current().collect())
    assert rows == [("d1", 1), ("d1", 2), ("d1", 4), ("d2", 1)]
    assert table.latest_version() == 2


def test_upsert_and_insert_are_idempotent(spark):
    cols = "date string, user_id bigint, ad_id bigint, click_count bigint"
    s = spark.createDataFrame([("d", 1, 1, 3), ("d", 2, 1, 1)], cols)
    u = spark.createDataFrame([("d", 1, 1, 5), ("d", 3, 1, 1)], cols)
    once = upsert(s, u, ["date", "user_id", "ad_id"])
    twice = upsert(once, u, ["date", "user_id", "ad_id"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(
        spark.createDataFrame([("d", 1, 1, 5), ("d", 2, 1, 1), ("d", 3, 1, 1)], cols).collect())
    bl = spark.createDataFrame([(1,)], "user_id bigint")
    new = spark.createDataFrame([(1,), (2,), (2,)], "user_id bigint")
    merged = insert_if_absent(bl, new, ["user_id"])
    assert sorted(r.user_id for r in insert_if_absent(merged, new, ["user_id"]).collect()) == [1, 2]


def test_rejects_and_parsed_cover_every_message(spark):
    df = log(spark, [f"{MS} p c 1 1", "junk", f"{MS} p c 1"])
    total = ads.parsed_clicks(df).count() + ads.rejected_clicks(df).count()
    assert total == df.select("topic_partition", "log_offset").distinct().count()
    assert ads.parsed_clicks(df).where(F.col("ts").isNull()).count() == 0


def test_sliding_windows_equal_native_window_grouping(spark):
    lines = [f"{MS + s * 1000} p c {u} {ad}" for s, u, ad in
             [(0, 1, 1), (59, 2, 1), (60, 1, 1), (3599, 3, 2), (3600, 1, 1), (7300, 2, 2), (-1, 4, 1)]]
    clicks = ads.parsed_clicks(log(spark, lines))
    got = ads.sliding_window_totals(clicks, 60)
    native = (clicks.groupBy(F.window("ts", "60 minutes", "1 minute").alias("w"), "ad_id")
              .agg(F.count(F.lit(1)).alias("click_count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ad_id",
                      "click_count"))
    assert sorted(got.collect()) == sorted(native.collect())


def test_an_unfinished_version_is_never_current(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "user_id long")
    table = VersionedTable(spark, str(tmp_path / "bans"), rows.schema)
    table.publish(rows)
    (tmp_path / "bans" / "v00000002").mkdir()
    assert table.latest_version() == 1 and table.current().count() == 2
    table.publish(rows.limit(1))
    assert table.latest_version() == 2 and table.current().count() == 1
