"""Repeated passages found by content-defined chunking.

A gear rolling hash over the last bytes decides after which words a chunk ends,
so a passage is cut alike wherever it stands and an insertion only changes the
chunks around it.  From every chunk on, the fewest chunks that are long enough for
a passage make a stretch.  Stretches are matched by digest; those that follow each
other in the same earlier text too make one repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.text_blocks import LOWER, TextBlock, mix, text_blocks

#: Words in a chunk, on average.
CHUNK_WORDS = 4
#: Words and characters that a repeated passage has at least, with one blank between words.
MIN_WORDS = 14
MIN_CHARS = 80
_GEAR = np.random.Generator(np.random.PCG64(11)).integers(0, 2**16, 256, dtype=np.uint16)[LOWER]


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Rolling hash at every byte, of it and the 15 bytes before: each older byte's value is shifted by one bit more."""
    total = _GEAR[data]
    for width in (1, 2, 4, 8):
        total[width:] = total[width:] + (total[:-width] << np.uint16(width))
    return total


def _stretches(block: TextBlock) -> dict[str, np.ndarray]:
    """Row, digest, first word's number, words and character range of the stretch from every chunk of a block."""
    begins, ends = block.words
    if not len(begins):
        return {}
    first = block.first_words()
    cut = gear_hash(block.data)[ends - 1] < 2**16 // CHUNK_WORDS
    cut[first[1:][first[1:] > 0] - 1] = True
    stop = np.flatnonzero(cut) + 1
    start = np.concatenate([[0], stop[:-1]])
    chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    length = np.concatenate([[0], np.cumsum(chars[ends] - chars[begins] + 1)])
    least = np.maximum(start + MIN_WORDS, np.searchsorted(length, length[start] + MIN_CHARS + 1))
    last = np.searchsorted(stop, least)
    row = np.searchsorted(first, start, side="right") - 1
    whole = last < len(stop)
    whole[whole] = stop[last[whole]] <= first[row[whole] + 1]
    start, stop, row = start[whole], stop[last[whole]], row[whole]
    before = chars[block.starts[row]]
    digest = block.phrase_hashes(start, stop)
    # where words recur so soon that a stretch overlaps its like, the n-th of them is matched with the n-th elsewhere
    order = np.lexsort((start, digest, row))
    back = np.diff(start[order], prepend=0)
    chained = (np.diff(row[order], prepend=-1) == 0) & (back < (stop - start)[order])
    chained[1:] &= digest[order][1:] == digest[order][:-1]
    places = np.arange(len(order))
    digest[order] ^= mix((places - np.maximum.accumulate(np.where(chained, 0, places))).astype(np.uint64))
    recurs = np.zeros(len(order), dtype=np.int64)
    recurs[order] = np.where(chained, back, 0)
    return {
        "row": row,
        "digest": digest.view(np.int64),
        "recurs": recurs,
        "at": start - first[row],
        "words": stop - start,
        "start": chars[begins[start]] - before,
        "end": chars[ends[stop - 1]] - before,
    }


def content_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of every text: ``doc_id``, ``digest``, ``at`` (words before it), ``words``, ``start`` and ``end`` (characters).

    ``recurs`` is the number of words back to its like that it overlaps, else 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for block in text_blocks(batch):
                if found := _stretches(block):
                    rows = pa.array(found.pop("row") + block.first_row)
                    digest = pa.array(found.pop("digest"))
                    small = {name: pa.array(values.astype(np.int32)) for name, values in found.items()}
                    yield pa.RecordBatch.from_pydict({"doc_id": ids.take(rows), "digest": digest, **small})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, digest bigint, recurs int, at int, words int, start int, end int"
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` that stand earlier too, in a document of lower ``doc_id`` or before in the same one.

    Returns one row per passage: ``doc_id``, its range ``start`` to ``end`` in characters,
    ``words``, and ``first_doc_id``, the first document that holds it.  A passage is a run of
    whole chunks with at least ``MIN_WORDS`` words and ``MIN_CHARS`` characters that stands there
    word for word.  Where a text goes on as another document does, a new passage begins, which may
    overlap the one before.  Case is ignored.  Texts without words and rows without ``doc_id`` have
    no passages; of rows that share a ``doc_id`` all give theirs.
    """
    stretches = content_stretches(docs.where("doc_id is not null"))
    place = F.struct("doc_id", "at")
    repeats = stretches.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    elsewhere = F.coalesce(place > F.col("first"), F.lit(False))
    later = stretches.join(repeats, "digest", "left").where(elsewhere | (F.col("recurs") > 0)).select(
        "doc_id", "at", "words", "start", "end",
        F.when(elsewhere, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("first_doc_id"),
        F.when(elsewhere, F.col("at") - F.col("first.at")).otherwise(F.col("recurs")).alias("shift"),
    )
    source = Window.partitionBy("doc_id", "first_doc_id", "shift").orderBy("at")
    reached = F.max(F.col("at") + F.col("words")).over(source.rowsBetween(Window.unboundedPreceding, -1))
    fresh = later.withColumn("fresh", F.coalesce(F.col("at") > reached, F.lit(True)).cast("int"))
    return (
        fresh.withColumn("run", F.sum("fresh").over(source.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "first_doc_id", "shift", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max(F.col("at") + F.col("words")) - F.min("at")).cast("bigint").alias("words"),
        )
        .select("doc_id", "start", "end", "words", "first_doc_id")
    )
