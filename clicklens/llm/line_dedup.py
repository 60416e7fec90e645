"""Near-duplicate lines by an exact set-similarity join.

A line is the set of its lower-cased words.  Words are ordered by rarity, so two
lines that are alike enough share a word among the first few of both.  Lines meet
on those words; the sizes, the words' positions and a parity sketch rule out pairs
that cannot reach the similarity, and the word sets of the rest are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.text_blocks import TextBlock, mix, text_blocks

SIMILARITY = 0.8
#: Hash buckets in which words are counted; the counts only set the order, not the result.
COUNT_BITS = 18
#: Uses of a word from which the lines that meet on it are dealt into blocks.
MEETING_LINES = 1 << 17
#: Very close earlier lines after which a line's pairs at one place do for a first check.
ENOUGH = 2
#: Differing sketch bits below which long lines, too, are surely close: half of what unlike lines have.
FEW_BITS = 32
PAIRS_AT_ONCE = 1 << 18


def _keys(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each set of words, whatever their order."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words))])
    return mix(sums[first + sizes] - sums[first])


@dataclass
class WordSets:
    """Sets of words, one after another: set i has ``sizes[i]`` words from place ``first[i]``."""

    words: np.ndarray
    first: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_column(cls, column: pa.ListArray, order: np.ndarray) -> WordSets:
        """The sets of an Arrow column, their words sorted as those of :class:`Lines` are."""
        words, ends = column.flatten().to_numpy().view(np.uint64), np.diff(column.offsets.to_numpy())
        rank = order[words >> np.uint64(64 - COUNT_BITS)]
        place = np.lexsort((words >> np.uint64(32), rank, np.repeat(np.arange(len(ends)), ends)))
        return cls(words[place], np.cumsum(ends) - ends, ends)

    @property
    def keys(self) -> np.ndarray:
        return _keys(self.words, self.first, self.sizes)


class Lines:
    """The lines of a block with their distinct words in ``order``, a rank per hash bucket.

    ``wanted`` picks lines by their row and number; by default all are taken.
    """

    def __init__(self, block: TextBlock, order: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None):
        breaks = np.flatnonzero(block.data == 10)
        row_lines = np.searchsorted(breaks, block.starts[:-1])
        line = np.searchsorted(breaks, block.words[0])
        hashes = block.word_hashes
        if wanted:
            every = np.arange(len(breaks) + 1)
            row = np.searchsorted(row_lines, every, side="right") - 1
            taken = wanted(row, every - row_lines[row])[line]
            line, hashes = line[taken], hashes[taken]
        rank = order[hashes >> np.uint64(64 - COUNT_BITS)].astype(np.uint64)
        if len(breaks) < 1 << 20:
            # ranks are under 2**12
            place = np.argsort(line.astype(np.uint64) << np.uint64(44) | rank << np.uint64(32) | hashes >> np.uint64(32))
        else:
            place = np.lexsort((hashes, rank, line))
        line, hashes = line[place], hashes[place]
        fresh = np.ones(len(line), dtype=bool)
        fresh[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
        line, self.words = line[fresh], hashes[fresh]
        self.first = np.flatnonzero(np.diff(line, prepend=-1))
        self.sizes = np.diff(self.first, append=len(line))
        line = line[self.first]
        self.row = np.searchsorted(row_lines, line, side="right") - 1
        self.number = line - row_lines[self.row]
        self.keys = _keys(self.words, self.first, self.sizes)

    def sketch(self, part: int) -> np.ndarray:
        """Parity, per bit, of the words that fall on it; two halves of 64 bits."""
        bits = np.where(self.words >> np.uint64(6) & np.uint64(1) == part, np.uint64(1) << (self.words & np.uint64(63)), np.uint64(0))
        return np.bitwise_xor.reduceat(bits, self.first)


def _lists(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """The first ``sizes`` values of each list that begins at ``first``."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    taken = np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[taken].view(np.int64)))


def _rarity(docs: DataFrame) -> np.ndarray:
    """Rank of each hash bucket by how often its words occur in all ``docs``, on a log scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch):
                counts += np.bincount(block.word_hashes >> np.uint64(64 - COUNT_BITS), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["bucket", "times"])

    found = docs.select("text").mapInArrow(count, "bucket bigint, times bigint").groupBy("bucket").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(1 << COUNT_BITS)
    counts[found["bucket"].to_numpy()] = found["times"].to_numpy()
    return np.minimum(np.log2(counts + 1) * 64, 4095).astype(np.uint16)


def _slot(doc_id, line):
    """Place of a line in a bitmap of 2**24 bits; for columns and arrays alike."""
    return (doc_id % (1 << 24) * 1_000_003 + line) % (1 << 24)


def _is_in(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _membership(rows: DataFrame, slot: Column) -> np.ndarray:
    """Bitmap of 2**24 bits that holds the ``slot`` of all rows."""
    found = (
        rows.select(F.pmod(slot, F.lit(1 << 24)).alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << 18, dtype=np.uint64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _need(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common words that two lines of the given sizes need."""
    return np.ceil((a + b) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)


def _early_words(lines: Lines | WordSets, order: np.ndarray, places: np.ndarray | None = None) -> pa.ListArray:
    """Meeting places of every line: a hash of each early word in the high half, the word's position in the low half.

    With a bitmap of ``places``, only those in it are given.

    Lines that a very frequent word would gather are dealt into blocks, and each block
    meets each other block apart.
    """
    # up to three words, only equal sets are alike enough
    early = np.where(lines.sizes > 3, lines.sizes - np.ceil(SIMILARITY * lines.sizes - 1e-9).astype(int) + 1, 0)
    line = np.repeat(np.arange(len(early)), early)
    at = np.arange(len(line)) - np.repeat(np.cumsum(early) - early, early)
    words = lines.words[lines.first[line] + at]
    times = 2.0 ** (order[words >> np.uint64(64 - COUNT_BITS)] / 64.0)
    blocks = np.maximum(times // MEETING_LINES, 1).astype(np.int64)
    entry = np.repeat(np.arange(len(line)), blocks)
    own = (lines.keys[line[entry]] % blocks[entry].astype(np.uint64)).astype(np.int64)
    other = np.arange(len(entry)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    pair = (np.minimum(own, other) * blocks[entry] + np.maximum(own, other)).astype(np.uint64)
    found = mix(words[entry] + pair) >> np.uint64(32) << np.uint64(32) | at[entry].astype(np.uint64)
    line = line[entry]
    if places is not None:
        wanted = _is_in(places, (found >> np.uint64(32)).astype(np.int64) % (1 << 24))
        found, line = found[wanted], line[wanted]
    counts = np.bincount(line, minlength=len(early))
    return _lists(found, np.cumsum(counts) - counts, counts)


def _pairs(table: pa.Table, enough: int | None) -> Iterator[pa.RecordBatch]:
    """Lines and earlier ones at the same place that pass the size, position and sketch filters.

    Without ``enough``, all such pairs of the lines that are ``open``.  Else a line is done after ``enough`` pairs that look twice as close as needed, so a large
    group of near copies does not give all its pairs; the last pair of a line that is ``done``
    says so.  ``slack`` is by how much a pair looks closer than needed.
    """
    doc, number = table["doc_id"].to_numpy(), table["line"].to_numpy()
    order = np.lexsort((number, doc, table["place"].to_numpy()))
    doc, number = doc[order], number[order]
    place, size, at, low, high = (table[name].to_numpy()[order] for name in ("place", "size", "at", "low", "high"))
    first = np.searchsorted(place, place, side="left")
    found = np.zeros(len(place), dtype=np.int64)
    later = np.arange(len(place)) if enough else np.flatnonzero(table["open"].to_numpy()[order])
    step = 0
    while len(later):
        step += 1
        later = later[later - step >= first[later]]
        if enough:
            later = later[found[later] < enough]
        for cut in range(0, len(later), PAIRS_AT_ONCE):
            b = later[cut : cut + PAIRS_AT_ONCE]
            a = b - step
            need = _need(size[a], size[b])
            spare = size[a] + size[b] - 2 * need
            apart = np.bitwise_count(low[a] ^ low[b]) + np.bitwise_count(high[a] ^ high[b])
            keep = apart <= spare
            a, b, need, close = a[keep], b[keep], need[keep], ((spare > 1) & (apart <= np.minimum(spare / 2, FEW_BITS)))[keep]
            slack = (spare - apart)[keep].astype(np.int32)
            keep = np.minimum(size[a], size[b]) >= SIMILARITY * np.maximum(size[a], size[b]) - 1e-9
            # the first common word leaves room for the others in both lines
            keep &= (size[a] - at[a] >= need) & (size[b] - at[b] >= need)
            keep &= np.minimum(at[a], at[b]) + np.minimum(size[a] - at[a], size[b] - at[b]) >= need
            a, b, close, slack = a[keep], b[keep], close[keep], slack[keep]
            found[b] += close
            if len(a):
                columns = [doc[b], number[b], doc[a], number[a], slack, close & (found[b] == enough)]
                yield pa.record_batch([pa.array(column) for column in columns], PAIR)


PAIR = ["doc_id", "line", "earlier_doc_id", "earlier_line", "slack", "done"]


def _candidates(entries: DataFrame, enough: int | None) -> DataFrame:
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [batch for batch in batches if len(batch)]:
            yield from _pairs(pa.Table.from_batches(rows), enough)

    found = entries.repartition("place").mapInArrow(meet, "doc_id bigint, line int, earlier_doc_id bigint, earlier_line int, slack int, done boolean")
    # a line has no pair with itself, though two of its words may share a place
    different = (F.col("doc_id") != F.col("earlier_doc_id")) | (F.col("line") != F.col("earlier_line"))
    return found.where(different).groupBy(*PAIR[:4]).agg(F.max("slack").alias("slack"), F.max("done").alias("done")).checkpoint()


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` of the lines of which a pair really has the similarity, by their word ``sets``."""
    earlier = sets.toDF("earlier_doc_id", "earlier_line", "earlier_words")
    both = pairs.join(sets, ["doc_id", "line"]).join(earlier, ["earlier_doc_id", "earlier_line"])
    common = F.size(F.array_intersect("words", "earlier_words"))
    alike = common >= SIMILARITY * (F.size("words") + F.size("earlier_words") - common) - 1e-9
    return both.where(alike).select("doc_id", "line").distinct()


def _word_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` and ``words`` of the lines in ``pairs``, and of few others."""
    ends = F.explode(F.array(F.struct("doc_id", "line"), F.struct(F.col("earlier_doc_id").alias("doc_id"), F.col("earlier_line").alias("line"))))
    slot = _slot(F.col("doc_id"), F.col("line"))
    bitmap = docs.sparkSession.sparkContext.broadcast(_membership(pairs.select(ends.alias("end")).select("end.*"), slot))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.zeros(1 << COUNT_BITS, dtype=np.uint16)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for block in text_blocks(batch):
                found = Lines(block, order, lambda row, number: _is_in(bitmap.value, _slot(ids[row + block.first_row], number)))
                if len(found.first):
                    words = _lists(found.words, found.first, found.sizes)
                    place = [pa.array(ids[found.row + block.first_row]), pa.array(found.number.astype(np.int32))]
                    yield pa.record_batch([*place, words], ["doc_id", "line", "words"])

    return docs.select("doc_id", "text").mapInArrow(read_sets, "doc_id bigint, line int, words array<bigint>").checkpoint()


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` of the lines of which a pair really has the similarity.

    The closest pair of each line is tried first, and the others only where that one fails.
    """
    closest = F.max(F.struct("slack", "earlier_doc_id", "earlier_line")).alias("closest")
    first = _alike(pairs.groupBy("doc_id", "line").agg(closest).select("doc_id", "line", "closest.*"), sets).checkpoint()
    others = pairs.join(first, ["doc_id", "line"], "left_anti")
    return first.unionByName(_alike(others, sets)).checkpoint()


def _meeting_places(sets: DataFrame, order: np.ndarray) -> np.ndarray:
    """Bitmap of the places where the lines with the word ``sets`` meet others."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            early = _early_words(WordSets.of_column(batch.column("words"), order), order)
            yield pa.record_batch([early.flatten()], ["early"])

    return _membership(sets.select("words").mapInArrow(find, "early bigint"), F.shiftright("early", 32))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` that are like an earlier one, by ``doc_id``.

    Lines are in the order of ``doc_id`` and their place in the text.  A line is repeated
    if an earlier line has a word set of Jaccard similarity ``SIMILARITY`` or more, whether
    or not that line is repeated itself; lines without words never are.  Returns a row for
    each document with repeated lines: ``repeated``, their numbers from 0.  Rows that share
    a ``doc_id`` are taken as copies; rows without one have no place.
    """
    docs = docs.where("doc_id is not null")
    order = _rarity(docs)

    def scan(batches: Iterator[pa.RecordBatch], full: bool = True, places: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for block in text_blocks(batch):
                lines = Lines(block, order)
                place = {
                    "doc_id": ids.take(pa.array(lines.row + block.first_row)),
                    "line": pa.array(lines.number.astype(np.int32)),
                    "key": pa.array(lines.keys.view(np.int64)),
                }
                if full:
                    place |= {
                        "size": pa.array(lines.sizes.astype(np.int32)),
                        "low": pa.array(lines.sketch(0).view(np.int64)),
                        "high": pa.array(lines.sketch(1).view(np.int64)),
                        "early": _early_words(lines, order, places and places.value),
                    }
                found = pa.RecordBatch.from_pydict(place)
                if places:
                    found = found.append_column("words", _lists(lines.words, lines.first, lines.sizes))
                    found = found.filter(pc.greater(pc.list_value_length(found.column("early")), 0))
                yield found

    names = "doc_id bigint, line int, key bigint"
    texts = docs.select("doc_id", "text")
    place = F.struct("doc_id", "line")
    shape = {"size": "int", "low": "bigint", "high": "bigint", "early": "array<bigint>"}

    def distinct(lines: DataFrame) -> DataFrame:
        """The first of equal lines."""
        others = [F.first(name).alias(name) for name in lines.columns if name not in ("doc_id", "line", "key")]
        return lines.groupBy("key").agg(F.min(place).alias("first"), *others).select("first.*", *[name for name in lines.columns[3:]])

    def entries(lines: DataFrame) -> DataFrame:
        """A row for each line and place where it meets others."""
        return lines.withColumn("early", F.explode("early")).select(
            F.shiftright("early", 32).cast("int").alias("place"),
            F.col("early").bitwiseAND(0xFFFF_FFFF).cast("int").alias("at"),
            *[name for name in lines.columns if name not in ("early", "words")],
        )

    schema = ", ".join([names, *(f"{name} {kind}" for name, kind in shape.items())])
    pairs = _candidates(entries(distinct(texts.mapInArrow(scan, schema))), ENOUGH)
    sets = _word_sets(docs, pairs)
    similar = _verified(pairs, sets)
    # lines that were done early, yet none of their pairs holds: all their pairs are tried
    open_lines = pairs.where("done").select("doc_id", "line").distinct().join(similar, ["doc_id", "line"], "left_anti").checkpoint()
    if not open_lines.isEmpty():
        places = docs.sparkSession.sparkContext.broadcast(_meeting_places(sets.join(open_lines, ["doc_id", "line"], "left_semi"), order))
        near = distinct(texts.mapInArrow(lambda batches: scan(batches, places=places), f"{schema}, words array<bigint>")).checkpoint()
        marked = near.join(open_lines.withColumn("open", F.lit(True)), ["doc_id", "line"], "left").withColumn("open", F.col("open").isNotNull())
        similar = similar.unionByName(_verified(_candidates(entries(marked), None), near.select("doc_id", "line", "words")))

    keyed = texts.mapInArrow(lambda batches: scan(batches, full=False), names).checkpoint()
    firsts = keyed.groupBy("key").agg(F.min(place).alias("first"))
    later = similar.select(F.struct("doc_id", "line").alias("first"), F.lit(True).alias("later"))
    marked = keyed.join(firsts.join(later, "first", "left"), "key").where((place > F.col("first")) | F.col("later"))
    return marked.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("repeated"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds, all other columns as they were.

    A null text stays null, and rows without ``doc_id`` keep all lines.
    """
    found = repeated_lines(docs).select("doc_id", F.col("repeated").alias("__repeated"))
    kept = F.filter(F.split("text", "\n", -1), lambda _, line: ~F.array_contains("__repeated", line))
    text = F.when(F.size("__repeated") > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))
    return docs.join(found, "doc_id", "left").withColumn("text", text).select(docs.columns)
