"""Benchmark decontamination: common word pairs, then Smith-Waterman alignment.

Test items are aligned word by word with the training texts, so edited and
paraphrased copies are scored too.  An alignment of high enough score links many
matched words to the next with at most one edit between them.  Such pairs are
counted first; only places with too few of them for a copy are left out.  Test
items are a query set: they go to the tasks in blocks of bounded size, and every
training text is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.text_blocks import TextBlock, mix, text_blocks

MATCH, MISMATCH, GAP = 2, -1, 1
#: Least alignment score of a copy, as a share of the score of the item itself.
MIN_SCORE = 0.5
#: Words in a row whose score every copy reaches, so that very short items have to stand there whole.
MIN_WORDS = 3
#: Items and characters of them that are sent to the tasks at once, and items that are searched at once there.
ITEMS_AT_ONCE, CHARS_AT_ONCE = 20_000, 16_000_000
ITEMS_SEARCHED = 1000
#: Text positions that are aligned at once.
POSITIONS = 1 << 18


def near_pairs(words: np.ndarray, apart: int) -> np.ndarray:
    """Hash of every word with the one ``apart`` words later."""
    return mix(words[:-apart] + mix(words[apart:]))


@dataclass
class Items:
    """A block of test items: word hashes end to end, and every pair of words with at most one between, by its hash."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    pairs: np.ndarray
    owners: np.ndarray
    adjacent: np.ndarray

    @classmethod
    def read(cls, ids: list, texts: list[str]) -> Items:
        blocks = list(text_blocks(pa.record_batch([pa.array(texts, pa.string())], ["text"])))
        words = np.concatenate([block.word_hashes for block in blocks])
        sizes = np.concatenate([np.diff(block.first_words()) for block in blocks])
        owners = np.repeat(np.arange(len(ids)), sizes)
        found = []
        for apart in (1, 2):
            inside = owners[:-apart] == owners[apart:]
            found.append((near_pairs(words, apart)[inside], owners[:-apart][inside], np.full(inside.sum(), apart == 1)))
        pairs, owner, adjacent = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((~adjacent, owner, pairs))
        pairs, owner, adjacent = pairs[order], owner[order], adjacent[order]
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])
        return cls(ids, words, np.concatenate([[0], np.cumsum(sizes)]), pairs[fresh], owner[fresh], adjacent[fresh])

    def links(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word positions of the block at which a pair of an item begins, the item, and 2 if the words adjoin in both, else 1."""
        shift = np.uint64(44)
        marked = np.zeros(1 << 20, dtype=bool)
        marked[self.pairs >> shift] = True
        edges = block.first_words()
        codes = []
        for apart in (1, 2):
            found = near_pairs(block.word_hashes, apart)
            at = np.flatnonzero(marked[found >> shift])
            low, high = (np.searchsorted(self.pairs, found[at], side) for side in ("left", "right"))
            at, low, high = at[high > low], low[high > low], high[high > low]
            inside = at + apart < edges[np.searchsorted(edges, at, side="right")]
            at, low, many = at[inside], low[inside], (high - low)[inside]
            pair = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
            loose = ~self.adjacent[pair] if apart == 1 else True
            codes.append((np.repeat(at, many) * len(self.ids) + self.owners[pair]) * 2 + loose)
        # of several pairs at one place, the closest counts
        codes = np.unique(np.concatenate(codes))
        codes = codes[np.diff(codes >> 1, prepend=-1) != 0]
        return *np.divmod(codes >> 1, len(self.ids)), 2 - (codes & 1)


def align(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of ``items`` with the same row of ``texts`` (word hashes)."""
    steps = np.arange(texts.shape[1] + 1) * GAP
    scores = np.zeros((len(texts), texts.shape[1] + 1), dtype=np.int64)
    best = np.zeros(len(texts), dtype=np.int64)
    for word in items.T:
        reached = np.maximum(scores - GAP, 0)
        reached[:, 1:] = np.maximum(reached[:, 1:], scores[:, :-1] + np.where(texts == word[:, None], MATCH, MISMATCH))
        scores = np.maximum.accumulate(reached + steps, axis=1) - steps
        best = np.maximum(best, scores.max(axis=1))
    return best


def _gather(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, filler: int) -> np.ndarray:
    """Rows of ``words[start:end]``, filled up to the longest."""
    places = starts[:, None] + np.arange(max(1, int((ends - starts).max())))
    return np.where(places < ends[:, None], words[np.minimum(places, len(words) - 1)], np.uint64(filler))


def find_copies(block: TextBlock, items: Items) -> list[tuple[int, int, float]]:
    """``(row, item, score)`` of every item that a text of the block holds a copy of."""
    at, item, weight = items.links(block)
    if not len(at):
        return []
    edges = block.first_words()
    sizes = np.diff(items.first)
    least = np.maximum(MIN_SCORE * MATCH * sizes, MATCH * MIN_WORDS)
    # every edit costs 1, so a copy of this score has no more words than this
    longest = np.maximum(MATCH * sizes + sizes - least, 1).astype(np.int64)
    row = np.searchsorted(edges, at, side="right") - 1
    # window n holds the copies that begin in the n-th stretch of that length
    window = (at - edges[row]) // longest[item] + 1
    windows = int(window.max()) + 1
    key = (item * block.rows + row) * windows + window
    key, place = np.unique(np.concatenate([key, key - 1]), return_inverse=True)
    total = np.bincount(place, np.concatenate([weight, weight]))
    # the first match scores 2 and each further one 2 less the edits before it: 2 at a close pair, 1 at one with an edit
    item = key // (block.rows * windows)
    likely = total + MATCH >= least[item]
    key, item = key[likely], item[likely]
    row, window = key // windows % block.rows, key % windows
    low = np.maximum(edges[row] + (window - 1) * longest[item], edges[row])
    high = np.minimum(edges[row] + (window + 1) * longest[item], edges[row + 1])
    best: dict[tuple[int, int], float] = {}
    order = np.argsort(sizes[item], kind="stable")
    while len(order):
        many = max(1, POSITIONS // int(2 * longest[item[order[-1]]]))
        part, order = order[-many:], order[:-many]
        scores = align(
            _gather(items.words, items.first[item[part]], items.first[item[part] + 1], 0),
            _gather(block.word_hashes, low[part], high[part], 1),
        )
        for k, score in zip(part.tolist(), scores.tolist(), strict=True):
            if score >= least[item[k]]:
                key = (int(row[k]), int(item[k]))
                best[key] = max(score / (MATCH * int(sizes[item[k]])), best.get(key, 0))
    return [(*key, score) for key, score in sorted(best.items())]


def _item_blocks(benchmark: DataFrame) -> Iterator[list[Items]]:
    """The test items in blocks of bounded size, each in parts to search one after another."""
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    count, chars = benchmark.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(-(-count // ITEMS_AT_ONCE), -(-chars // CHARS_AT_ONCE))
    for number in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        parts = [rows[at : at + ITEMS_SEARCHED] for at in range(0, len(rows), ITEMS_SEARCHED)]
        if parts:
            yield [Items.read([row.item_id for row in part], [row.text for row in part]) for part in parts]


def benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per training text and test item it holds a copy of: ``doc_id``, ``item_id``, ``score``.

    ``score`` is the best alignment's score as a share of the item's own, ``MIN_SCORE`` to 1;
    every text and item that reach it are found.  Case is ignored.  Null and empty texts
    match nothing, nor do items of fewer than ``MIN_WORDS`` words.  Repeated rows each
    give their matches.
    """
    kind = benchmark.schema["item_id"].dataType
    schema = f"doc_id bigint, item_id {kind.simpleString()}, score double"
    found = docs.sparkSession.createDataFrame([], schema)
    for parts in _item_blocks(benchmark):

        def scan(batches: Iterator[pa.RecordBatch], parts: list[Items] = parts) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                rows = [
                    {"doc_id": ids[block.first_row + row], "item_id": items.ids[item], "score": score}
                    for block in text_blocks(batch)
                    for items in parts
                    for row, item, score in find_copies(block, items)
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(scan, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that hold a copy of a test item, all columns as they were."""
    for parts in _item_blocks(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], parts: list[Items] = parts) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                for block in text_blocks(batch):
                    for items in parts:
                        clean[[block.first_row + row for row, _, _ in find_copies(block, items)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
