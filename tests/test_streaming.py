"""Replays of small hand-made logs, one file per micro-batch."""

import datetime as dt
import os
import time

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from clicklens.sources.streams import log_file_stream
from clicklens.streaming import ad_traffic as at
from tests.factories import log

MS = 1772359200000  # 2026-03-01 10:00:00 UTC


def _write_batches(folder, batches, first=0):
    os.makedirs(folder, exist_ok=True)
    offset = sum(len(b) for b in batches[:first])
    t0 = dt.datetime(2026, 3, 1, 10, 0, 0)
    for i, lines in enumerate(batches[first:], start=first):
        rows = [(0, offset + j, t0 + dt.timedelta(seconds=offset + j), v) for j, v in enumerate(lines)]
        offset += len(lines)
        table = pa.table({"topic_partition": pa.array([r[0] for r in rows], pa.int32()),
                          "log_offset": pa.array([r[1] for r in rows], pa.int64()),
                          "received_at": pa.array([r[2] for r in rows], pa.timestamp("us")),
                          "value": pa.array([r[3] for r in rows], pa.string())})
        path = os.path.join(folder, f"ad_click_log-{i:03d}.parquet")
        pq.write_table(table, path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def _ban_case():
    # made-up clicks: user 1 clicks ad 9 twice, then once, then once, in three batches of one day
    return [[f"{MS} p c 1 9", f"{MS + 1} p c 1 9", f"{MS + 2} p c 2 9"],
            [f"{MS + 3} p c 1 9", "not a click"],
            [f"{MS + 4} p c 1 9", f"{MS + 5} p c 2 9"]]


def test_a_lagging_partition_and_a_late_copy_lose_and_add_nothing(spark, tmp_path):
    """Made-up clicks: partition 1 is three days behind, and one message of partition 0 comes again at the end."""
    ms = 1772323200000
    line = lambda n: f"{ms + n} Hebei Handan {n} 1"
    days = [F.expr(f"received_at + interval {n} days") for n in (0, 3, -1, 6)]
    ahead, behind = log(spark, [line(1), line(2)]), log(spark, [line(3), line(4)], partition=1)
    parts = [ahead, log(spark, [line(5)], start_offset=2).withColumn("received_at", days[1]), behind.withColumn("received_at", days[2]),
             ahead.limit(1).withColumn("received_at", days[3])]
    source = str(tmp_path / "log")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
    store = at.AdTrafficStore(str(tmp_path / "store"))
    stream = log_file_stream(spark, source, 1)
    at.run_to_end(at.start_ad_traffic(stream, store, str(tmp_path / "checkpoint"), trigger={"availableNow": True}))
    assert sorted(r.user_id for r in store.parsed(spark).collect()) == [1, 2, 3, 4, 5]
    assert store.ad_stat(spark).agg(F.sum("click_count")).first()[0] == 5
