"""Importance resampling of documents towards a target collection.

Words and pairs of words are hashed to buckets.  A bucket's gain says how much more
frequent it is in the target than in the documents; a document's weight is the mean gain
of its words and pairs.  With a Gumbel number added to each weight, the highest scores are
a draw without replacement.  The last score to be drawn is found by distributed
quickselect, so only the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 10_000
#: Documents with fewer words are not drawn.
MIN_WORDS = 20
#: Random keys by which the rows that may hold the wanted one are parted at a time.
PIVOTS = 31
#: Bytes of a text that are cut into words at a time.
PART_BYTES = 1 << 22

#: Letters A-Z in lower case, digits and all bytes of other characters stay; the rest parts words.
LETTERS = bytes(
    code + 32 if chr(code) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


_AFTER = np.array([~crc32(bytes([code]), 0xFFFFFFFF) & 0xFFFFFFFF for code in range(256)], dtype=np.uint32)


def _add_blank(sums: np.ndarray) -> np.ndarray:
    """Checksums of strings with a blank added, from the checksums of the strings."""
    state = ~sums
    return ~(_AFTER[(state ^ np.uint32(0x20)) & np.uint32(0xFF)] ^ (state >> np.uint32(8)))


def _features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and the buckets of words and of pairs with the word before, for each part of a text."""
    data, at, last = text.translate(LETTERS), 0, []
    while at < len(data):
        end = data.find(b" ", at + PART_BYTES)
        end = len(data) if end < 0 else end
        words, at = data[at:end].split(), end
        if words:
            sums = np.fromiter(map(crc32, words), np.uint32, len(words))
            first = not last
            starts = last + _add_blank(sums).tolist()
            last = starts[-1:]
            pairs = list(map(crc32, words[1:] if first else words, starts))
            yield len(words), np.concatenate([sums, np.array(pairs, dtype=np.uint32)]) % np.uint32(BUCKETS)


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """Bytes of each text, one at a time; a null text is empty."""
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in batch.column("text").cast(pa.large_binary()))


def bucket_counts(docs: DataFrame) -> DataFrame:
    """``bucket`` and ``times``: how many words and pairs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in _texts(batch):
                for _, buckets in _features(text):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "times": counts})

    return docs.select("text").mapInArrow(count, "bucket bigint, times bigint").groupBy("bucket").agg(F.sum("times").alias("times"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """For each bucket 1000 times the logarithm of its share in ``target`` over that in ``docs``, rounded down."""
    every = docs.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket")
    both = every.join(bucket_counts(docs).withColumnRenamed("times", "s"), "bucket", "left").join(
        bucket_counts(target).withColumnRenamed("times", "t"), "bucket", "left"
    )
    s, t = (F.coalesce(name, F.lit(0)).cast("double") for name in ("s", "t"))
    found = both.select("bucket", s.alias("s"), t.alias("t")).toPandas().sort_values("bucket")
    s, t = found["s"].to_numpy(), found["t"].to_numpy()
    shares = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.array([math.floor(1000 * math.log(share)) for share in shares])


def with_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down, or 0 without features."""
    gains = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in _texts(batch):
                parts = [(words, len(buckets), int(gains.value[buckets].sum())) for words, buckets in _features(text)]
                words, features, total = map(sum, zip(*parts, strict=True)) if parts else (0, 0, 0)
                found.append((words, features, total // features if features else 0))
            columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
            ids = batch.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel(seed: int) -> Column:
    """1000 times a Gumbel number that depends on ``seed`` and ``doc_id`` alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def _order() -> Column:
    """The key by which rows are drawn: high scores first, of equal ones the lesser ``doc_id``."""
    return F.struct((-F.col("score")).alias("down"), F.col("doc_id").alias("doc_id"))


def _literal(key: tuple[int, int]) -> Column:
    return F.struct(F.lit(key[0]).cast("bigint").alias("down"), F.lit(key[1]).cast("bigint").alias("doc_id"))


def select_key(rows: DataFrame, place: int) -> tuple[int, int]:
    """The key at ``place``, from 1, in the order of all ``rows``, found without sorting them.

    Random keys part the rows that may hold it; exact counts before, at and after each key
    say between which two it lies.  At most ``2 * PIVOTS + 1`` counts reach the driver at a time.
    """
    rows = rows.select(_order().alias("key"))
    turn = 0
    while True:
        turn += 1
        picked = rows.orderBy(F.xxhash64("key", F.lit(turn))).limit(PIVOTS).collect()
        pivots = sorted({tuple(row["key"]) for row in picked})
        keys = F.array(*map(_literal, pivots))
        before = F.size(F.filter(keys, lambda pivot: pivot < F.col("key")))
        counts = dict(rows.groupBy((2 * before + F.array_contains(keys, F.col("key")).cast("int")).alias("part")).count().collect())
        for part in range(2 * len(pivots) + 1):
            if place <= counts.get(part, 0):
                break
            place -= counts.get(part, 0)
        else:
            raise ValueError("there are fewer rows than the wanted place")
        at = part // 2
        if part % 2:
            return pivots[at]
        if at:
            rows = rows.where(F.col("key") > _literal(pivots[at - 1]))
        if at < len(pivots):
            rows = rows.where(F.col("key") < _literal(pivots[at]))


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``rank`` in the order of keys, from 1."""
    rows = rows.withColumn("down", -F.col("score")).repartitionByRange("down", "doc_id").sortWithinPartitions("down", "doc_id")
    # the number holds the partition in its upper bits and the row in the lower 33
    rows = rows.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)).checkpoint()
    sizes = rows.groupBy("part").count()
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    row = F.col("place").bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + row + 1)


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (``doc_id``, ``text``) with ``MIN_WORDS`` or more, likelier the more they are like ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row; rows
    that are not drawn have no rank.  A null text has no words.  Rows without ``doc_id``
    have no score and are not drawn; rows that repeat one are drawn on their own.
    """
    scored = with_weights(docs, bucket_gains(docs, target)).withColumn("score", F.col("weight") + gumbel(seed)).checkpoint()
    able = (F.col("n_words") >= MIN_WORDS) & F.col("doc_id").isNotNull()
    wanted = percent * scored.where(able).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    none = F.lit(None).cast("bigint").alias("rank")
    if not wanted:
        return scored.select(*columns, none)
    drawn = able & (_order() <= _literal(select_key(scored.where(able), wanted)))
    winners = _ranked(scored.where(drawn)).select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return winners.unionByName(scored.where(~drawn).select(*columns, none))
