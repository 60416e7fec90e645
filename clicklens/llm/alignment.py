"""Alignment of the tokens that two tokenizers make of the same texts.

Both kinds of tokens cover the same bytes, so the tokens that overlap are those in which
each token of one side begins, and the other way round.  Bytes where tokens of both sides
end cut a text into groups.  Texts repeat their words and no token goes beyond a word, so
each task aligns the distinct words of a block once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicklens.llm.word_encoder import LONG_SPACE, WordEncoder, json_encoder, piece_encoder, split_at_blanks, text_parts
from clicklens.session import checkpoint_root

#: White space at which texts are not cut into words.
UNCUT_SPACE = f"  |{LONG_SPACE}"
#: Linked id pairs whose counts are sent to the tasks at a time; more take another pass over the aligned texts.
SENT_PAIRS = 1 << 22
ROW_GROUP_BYTES = 1 << 24
#: Bytes of text that are aligned together; aligning takes many times their memory.
ALIGNED_BYTES = 1 << 21
#: Stems whose ids each of the two encoders remembers.
CACHED_STEMS = 60_000


@dataclass
class Side:
    """One tokenizer and the bytes of each of its tokens."""

    encoder: WordEncoder
    tokens: pa.LargeBinaryArray


@lru_cache(maxsize=1)
def byte_level_side(model: str) -> Side:
    """A byte-level tokenizer in JSON.

    Its tokens write printable bytes of Latin-1 as they are and the others, in order, as the characters from U+0100.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [code for code in range(256) if code not in printable]
    byte_of = {chr(code): code for code in printable} | {chr(0x100 + rank): code for rank, code in enumerate(others)}
    tokenizer = Tokenizer.from_str(model)
    names = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return Side(json_encoder(model, True, CACHED_STEMS), pa.array([bytes(map(byte_of.__getitem__, name)) for name in names], pa.large_binary()))


@lru_cache(maxsize=1)
def piece_side(model: bytes) -> Side:
    """A SentencePiece model; its pieces write a blank as U+2581 and single bytes as ``<0xHH>``."""
    pieces = SentencePieceProcessor(model_proto=model)
    tokens = [
        bytes([int(name[3:5], 16)]) if pieces.is_byte(at) else name.replace("\u2581", " ").encode()
        for at, name in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
    ]
    return Side(piece_encoder(model, CACHED_STEMS), pa.array(tokens, pa.large_binary()))


@dataclass
class Tokens:
    """Tokens of many words, one word after another: ids, tokens of each word, and the byte where each token ends."""

    ids: np.ndarray
    counts: np.ndarray
    ends: np.ndarray

    @property
    def words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def _encode(side: Side, stems: list[str], words: int, uncut: list[str]) -> tuple[np.ndarray, np.ndarray, pa.LargeBinaryArray]:
    """Ids of all words, given by their stems, and uncut texts, how many each has, and the bytes of each token."""
    ids, counts = side.encoder.encode_stems(stems, words)
    if uncut:
        more, lengths = side.encoder.encode_starts(uncut)
        ids, counts = ids + more, np.concatenate([counts, lengths])
    ids = np.frombuffer(ids, dtype="<u4")
    return ids, counts, side.tokens.take(pa.array(ids))


def _offsets(values: pa.Array) -> np.ndarray:
    """Where each value begins and the last ends, for arrays that are no slices."""
    return np.frombuffer(values.buffers()[1], np.int64)[: len(values) + 1] if len(values) else np.zeros(1, np.int64)


def _data(values: pa.Array) -> memoryview:
    """The bytes of all values, one after another."""
    return memoryview(values.buffers()[2] or b"")


def _covered(counts: np.ndarray, tokens: pa.LargeBinaryArray, texts: pa.LargeStringArray) -> np.ndarray:
    """Whether the tokens of each text, joined, have its bytes."""
    ends = _offsets(tokens)[np.concatenate([[0], np.cumsum(counts)])]
    wanted = _offsets(texts)
    have, want = _data(tokens), _data(texts)
    if np.array_equal(ends, wanted) and have[: ends[-1]] == want[: ends[-1]]:
        return np.ones(len(counts), dtype=bool)
    spans = zip(ends.tolist(), ends[1:].tolist(), wanted.tolist(), wanted[1:].tolist(), strict=False)
    return np.array([have[a:b] == want[c:d] for a, b, c, d in spans])


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens of ``a`` and of ``b`` that overlap, once for each overlap."""
    begins = [np.concatenate([[0], side.ends[:-1]]) for side in (a, b)]
    left = pd.DataFrame({"at": begins[0], "a": np.arange(len(a.ids))})
    right = pd.DataFrame({"at": begins[1], "b": np.arange(len(b.ids))})
    forth = pd.merge_asof(left, right, on="at")
    back = pd.merge_asof(right, left, on="at")
    # tokens that begin together are found both ways
    back = back[begins[0][back["a"]] != back["at"]]
    return np.concatenate([forth["a"], back["a"]]), np.concatenate([forth["b"], back["b"]])


@lru_cache(maxsize=1)
def _labels(size: int) -> pa.LargeStringArray:
    """Ids as they are written first in a group, first after the bar, and later."""
    return pa.array([f"{mark}{at}" for mark in ";|," for at in range(size)], pa.large_string())


def _sums(counts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` between neighbouring ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(counts)])[ends])


def _groups(a: Tokens, b: Tokens, size: int) -> tuple[np.ndarray, pa.LargeStringArray]:
    """Number of groups in each word, and the groups written as ``;a1,a2|b1``."""
    ends = np.zeros((2, max(int(a.ends[-1]), int(b.ends[-1])) + 1 if len(a.ends) else 1), dtype=bool)
    ends[0, a.ends] = ends[1, b.ends] = True
    last = [ends[1, a.ends], ends[0, b.ends]]
    group = [np.cumsum(one) - one for one in last]
    totals = [np.concatenate([[0], np.cumsum(np.bincount(one))]) for one in group]
    first = [np.diff(one, prepend=-1) != 0 for one in group]
    order = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
    order[np.arange(len(a.ids)) + totals[1][group[0]]] = a.ids + np.where(first[0], 0, 2 * size)
    order[np.arange(len(b.ids)) + totals[0][group[1] + 1]] = b.ids + np.where(first[1], size, 2 * size)
    written = _labels(size).take(pa.array(order))
    word_ends = np.concatenate([[0], np.cumsum(a.counts + b.counts)])
    offsets = _offsets(written)[word_ends]
    texts = pa.LargeStringArray.from_buffers(len(a.counts), pa.py_buffer(offsets), written.buffers()[2] or pa.py_buffer(b""))
    return _sums(last[0], np.concatenate([[0], np.cumsum(a.counts)])), texts


BLOCK = {
    "block": "bigint",
    **{name: "array<bigint>" for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
    "groups_sha256": "array<string>",
    # the words of each document, the links of each word, and the linked id pairs of the block
    **{name: "array<int>" for name in ("n_words", "words", "word_links", "links")},
    **{name: "array<bigint>" for name in ("pairs", "times")},
}


_ARROW = {"array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string())}


def _align(a: Side, b: Side, texts: pa.LargeStringArray) -> dict[str, np.ndarray | list]:
    """All that :data:`BLOCK` holds of ``texts``, without ``block`` and ``doc_id``."""
    blank = pa.scalar(" ", pa.large_string())
    none = pa.scalar("", pa.large_string())
    uncut = pc.match_substring_regex(pc.binary_join_element_wise(blank, texts, none), UNCUT_SPACE)
    cut = split_at_blanks(pc.if_else(uncut, "", texts))
    first = cut.offsets.to_numpy()
    coded = cut.flatten().dictionary_encode()
    place = coded.indices.to_numpy().copy()
    distinct, uncut = coded.dictionary, np.flatnonzero(uncut.to_numpy(zero_copy_only=False))
    place[first[uncut]] = len(distinct) + np.arange(len(uncut))
    whole = pc.binary_join_element_wise(blank, texts.take(pa.array(uncut)), none)
    lead = pc.if_else(pc.starts_with(distinct, "\n"), none, blank)
    words = pa.concat_arrays([pc.binary_join_element_wise(lead, distinct, none), whole])

    # both encoders keep blanks with their words, so they remember the same strings
    stems = a.encoder.word_stems(distinct.to_pylist())
    sides = [_encode(side, stems, len(distinct), whole.to_pylist()) for side in (a, b)]
    del stems
    good = _covered(*sides[0][1:], words) & _covered(*sides[1][1:], words)
    found = []
    for ids, counts, tokens in sides:
        lengths = pc.binary_length(tokens).to_numpy()
        if not good.all():
            kept = np.repeat(good, counts)
            ids, lengths, counts = ids[kept], lengths[kept], np.where(good, counts, 0)
        found.append(Tokens(ids, counts, np.cumsum(lengths)))
    left, right = found

    # texts that are empty or have a word without tokens have none
    full = (_sums(~good[place], first) == 0) & (pc.binary_length(texts).to_numpy() > 0)
    n_words = np.where(full, np.diff(first), 0)
    place = place[np.repeat(full, np.diff(first))]
    ends = np.concatenate([[0], np.cumsum(n_words)])

    in_a, in_b = overlaps(left, right)
    word = left.words[in_a]
    order = np.argsort(word, kind="stable")
    pairs, links = np.unique(left.ids[in_a[order]].astype(np.int64) * len(b.tokens) + right.ids[in_b[order]], return_inverse=True)
    word_links = np.bincount(word, minlength=len(words))
    times = np.bincount(links, weights=np.bincount(place, minlength=len(words))[word[order]], minlength=len(pairs)).astype(np.int64)
    n_groups, groups = _groups(left, right, max(len(a.tokens), len(b.tokens)))
    written = groups.take(pa.array(place))
    marks = _offsets(written)[ends].tolist()
    data = _data(written)
    digests = [sha256(data[begin + 1 : end]).hexdigest() if end > begin else "" for begin, end in zip(marks, marks[1:], strict=False)]
    per_word = {"n_a": left.counts, "n_b": right.counts, "n_groups": n_groups, "n_links": word_links}
    return {
        **{name: _sums(counts[place], ends) for name, counts in per_word.items()},
        "groups_sha256": digests,
        "n_words": n_words,
        "words": place,
        "word_links": word_links,
        "links": links,
        "pairs": pairs,
        "times": times,
    }


def _count_links(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each document ``n_best`` and ``count_sum`` over the links whose id pair is in ``pairs``, which fits into a task."""
    table = pairs.toPandas().sort_values("pair")
    sent = blocks.sparkSession.sparkContext.broadcast([table[name].to_numpy() for name in ("pair", "times", "best")])
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # tokenizers are done with, and their memory is needed here
        for loaded in (byte_level_side, piece_side, json_encoder, piece_encoder, _labels):
            loaded.cache_clear()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        keys, times, best = sent.value
        for batch in batches:
            for at in range(len(batch)):
                block = {name: batch.column(name)[at] for name in batch.schema.names}
                pair, links, word_links, words, n_words = (
                    block[name].values.to_numpy(zero_copy_only=False) for name in ("pairs", "links", "word_links", "words", "n_words")
                )
                spot = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
                known = keys[spot] == pair if len(keys) else np.zeros(len(pair), dtype=bool)
                word_ends, ends = (np.concatenate([[0], np.cumsum(counts)]) for counts in (word_links, n_words))
                sums = []
                for value in (best, times):
                    of_pair = np.where(known, value[spot], 0).astype(np.int64) if len(keys) else np.zeros(len(pair), dtype=np.int64)
                    sums.append(_sums(_sums(of_pair[links], word_ends)[words], ends))
                rows = len(n_words)
                yield pa.RecordBatch.from_pydict(
                    {"block": pa.array(np.full(rows, block["block"].as_py())), "row": pa.array(np.arange(rows))}
                    | {name: block[name].values for name in kept}
                    | {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1]), "groups_sha256": block["groups_sha256"].values}
                )

    numbers = ["block", "row", *kept, "n_best", "count_sum"]
    used = blocks.select("block", *kept, "groups_sha256", "n_words", "words", "word_links", "links", "pairs")
    return used.mapInArrow(count, ", ".join(f"{name} bigint" for name in numbers) + ", groups_sha256 string")


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens that a byte-level tokenizer (a) and a SentencePiece model (b) make of all ``docs`` (``doc_id``, ``text``).

    Both read a blank and the text.  Returns for every row ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links (overlapping tokens), ``n_best``, ``count_sum``
    and ``groups_sha256``.  The count of a pair of ids is the number of links between them in
    all texts: ``count_sum`` adds it up over the links, and ``n_best`` are the links whose
    count is the highest of their id of b.  The digest is that of the groups, written as
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those whose tokens don't hold
    all of their bytes, have no tokens, zeros and an empty digest.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as one, open(piece_file, "rb") as other:
        models = spark.sparkContext.broadcast((one.read(), other.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_side(models.value[0]), piece_side(models.value[1])
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, texts in text_parts(batch.column("text"), ALIGNED_BYTES):
                found = _align(a, b, texts)
                found["doc_id"] = batch.column("doc_id").slice(row, len(texts)).cast(pa.int64())
                lists = [pa.array([found[name]], _ARROW[kind]) for name, kind in BLOCK.items() if name != "block"]
                yield pa.RecordBatch.from_arrays([pa.array([number]), *lists], list(BLOCK))
                number += 1
                # a worker serves many tasks, and Arrow would keep the most that any block took
                del found, lists
                pa.default_memory_pool().release_unused()

    folder = f"{checkpoint_root(spark)}/aligned-{uuid4().hex}"
    blocks = docs.select("doc_id", "text").mapInArrow(align, ", ".join(f"{name} {kind}" for name, kind in BLOCK.items()))
    blocks.write.options(**{"compression": "zstd", "parquet.block.size": ROW_GROUP_BYTES}).parquet(folder)
    blocks = spark.read.parquet(folder)
    zipped = F.explode(F.arrays_zip("pairs", "times")).alias("one")
    with open(piece_file, "rb") as file:
        size = SentencePieceProcessor(model_proto=file.read()).get_piece_size()
    counts = blocks.select(zipped).groupBy(F.col("one.pairs").alias("pair")).agg(F.sum("one.times").alias("times"))
    highest = counts.groupBy((F.col("pair") % size).alias("b")).agg(F.max("times").alias("highest"))
    pairs = counts.withColumn("b", F.col("pair") % size).join(highest, "b")
    pairs = pairs.select("pair", "times", (F.col("times") == F.col("highest")).alias("best")).checkpoint()
    turns = max(1, -(-pairs.count() // SENT_PAIRS))
    parts = [_count_links(blocks, pairs.where(F.pmod(F.hash("pair"), F.lit(turns)) == turn)) for turn in range(turns)]
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if turns == 1:
        return parts[0].select(columns)
    summed = [F.sum(name).alias(name) if name in ("n_best", "count_sum") else F.first(name).alias(name) for name in columns]
    return reduce(DataFrame.unionByName, parts).groupBy("block", "row").agg(*summed).select(columns)
