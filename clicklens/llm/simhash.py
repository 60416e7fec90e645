"""SimHash near-duplicate detection with a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint.  Distinct fingerprints are then joined by
Hamming distance: two that differ in at most three bits agree on a whole block
when the bits are cut into one block more than that, so each goes to one group
per block, and each group is searched with a :class:`GrayIndex`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.components import connected_components
from clicklens.llm.gray_index import GrayIndex
from clicklens.llm.text_blocks import LOWER, WHITE, TextBlock, text_blocks

SEED = 42
#: Fingerprints in one group beyond which the group is split by further blocks of bits.
GROUP_ROWS = 100_000
#: Splits of a large group; four blocks each time leave so few free bits that no group can be large.
MAX_SPLITS = 3


def _block_fingerprints(block: TextBlock, shingle_words: int) -> np.ndarray:
    """64-bit SimHash of each text of a block over its word shingles, A-Z lower-cased."""
    inside = ~WHITE[block.data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    spaced = TextBlock(0, np.where(inside, LOWER[block.data], 0x20)[keep].astype(np.uint8), block.starts)
    begins, ends = spaced.words
    first = np.searchsorted(block.words[0], block.starts)
    counts = np.diff(first)
    shingles = np.where(counts, np.maximum(counts - shingle_words + 1, 1), 0)
    total = int(shingles.sum())
    result = np.zeros(block.rows, dtype=np.uint64)
    if not total:
        return result
    shingle_starts = np.cumsum(shingles) - shingles
    row = np.repeat(np.arange(block.rows), shingles)
    word = np.arange(total) - shingle_starts[row] + first[row]
    last = np.minimum(word + shingle_words, first[row + 1]) - 1
    text = spaced.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(text[a:b], SEED) for a, b in zip(begins[word].tolist(), ends[last].tolist(), strict=True)),
        dtype=np.uint64,
        count=total,
    )
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    filled = np.flatnonzero(shingles)
    ones = np.add.reduceat(bits, shingle_starts[filled], axis=0, dtype=np.int32)
    major = np.packbits(2 * ones > shingles[filled, None], axis=1)
    result[filled] = major.view(">u8").ravel()
    return result


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` (bigint) of every row; texts without words, or null, have fingerprint 0."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_block_fingerprints(block, shingle_words) for block in text_blocks(batch)]
            if parts:
                codes = np.concatenate(parts).view(np.int64)
                yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(codes)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, fingerprint bigint")


def _child_masks(mask: int, blocks: int) -> list[int]:
    """``mask`` with each of ``blocks`` nearly equal shares of its free bits added."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << bit for bit in part.tolist()) for part in np.array_split(np.array(free), blocks)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _with_groups(codes: DataFrame, masks: list[int], blocks: int) -> DataFrame:
    """Send every row to the groups below its own: one per share of the bits its group leaves free."""
    children = F.create_map(
        *[
            part
            for mask in masks
            for part in (F.lit(_signed(mask)), F.array(*[F.lit(_signed(child)) for child in _child_masks(mask, blocks)]))
        ]
    )
    return codes.withColumn("mask", F.explode(children[F.col("mask")])).withColumn(
        "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _links(codes: DataFrame, max_distance: int) -> DataFrame:
    """Links (``node``, ``other``) that join all ``codes`` (``id``, ``fingerprint``) within ``max_distance`` bits.

    A link leads from a fingerprint to the least id it is joined with inside one
    group, so a group gives at most one link per row, never all its pairs.
    """
    blocks = max_distance + 1
    masks = [0]
    waiting, ready = _with_groups(codes.withColumn("mask", F.lit(0).cast("bigint")), masks, blocks), None
    for _ in range(MAX_SPLITS):
        masks = [child for mask in masks for child in _child_masks(mask, blocks)]
        large = waiting.groupBy("mask", "pattern").count().where(F.col("count") > GROUP_ROWS).drop("count").checkpoint()
        if large.isEmpty():
            break
        small = waiting.join(large, ["mask", "pattern"], "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        waiting = _with_groups(waiting.join(large, ["mask", "pattern"], "left_semi"), masks, blocks)
    groups = waiting if ready is None else ready.unionByName(waiting)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        mask, pattern, code, ids = (table[name].to_numpy() for name in ("mask", "pattern", "fingerprint", "id"))
        order = np.lexsort((pattern, mask))
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (np.diff(mask[order]) != 0) | (np.diff(pattern[order]) != 0)
        group = np.empty(len(order), dtype=np.int64)
        group[order] = np.cumsum(fresh)
        label = GrayIndex(group, code.view(np.uint64)).components(max_distance)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids)
        linked = least[label] != ids
        yield pa.record_batch([pa.array(ids[linked]), pa.array(least[label][linked])], ["node", "other"])

    return (
        groups.select("mask", "pattern", "fingerprint", "id")
        .repartition("mask", "pattern")
        .mapInArrow(join, "node bigint, other bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose fingerprints link at ``max_distance`` or fewer bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (bigint) and
    ``component_id``, the least ``doc_id`` reachable over links.  Null and empty
    texts share fingerprint 0.  A row without ``doc_id`` takes part through its
    fingerprint only; its component is null if no row of the component has an id.
    Equal fingerprints are merged before anything is joined, so copies cost nothing.
    """
    marked = fingerprints(docs, shingle_words).checkpoint()
    codes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null").checkpoint()
    components = connected_components(_links(codes, max_distance)).withColumnRenamed("node", "id")
    named = codes.join(components, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep of each group of near duplicates the row with the least ``doc_id``, with all its columns.

    Rows that repeat a ``doc_id`` are one document and leave one row.  Rows
    without ``doc_id`` cannot be told apart and all stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), shingle_words, max_distance)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)
