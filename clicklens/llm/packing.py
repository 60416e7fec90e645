"""Hierarchical packing of tokenised documents into windows of several context sizes.

Documents are routed to the smallest context size that holds them.  Windows are
packed from the longest size down; gaps in long windows are filled with the
largest pieces that fit, from shorter tiers too, and a last gap is closed by
cutting the shortest piece.  Every task packs the documents it reads, so texts
are not shuffled and a task that runs again gives the same windows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clicklens.llm.word_encoder import ID_BYTES, json_encoder

CONTEXT_SIZES = (512, 1024, 2048, 4096)
#: Windows that end a task go down in powers of two to this size; only fewer tokens are ever padded.
LAST_SIZE = 64
#: Tokens in a training step; each step has windows of one context size.
STEP_TOKENS = 32 * 4096
#: Tokens that a task holds before it packs them.
BUFFER_TOKENS = 1 << 21

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, context_size int, step_id bigint"
)


class Packer:
    """Packs pieces ``(length, doc_id, start, doc_tokens, ids)`` into windows of the given context sizes."""

    def __init__(self, sizes: tuple[int, ...], partition: int):
        self.sizes = sorted(sizes)
        self.pool: list[tuple] = []
        self.tokens = 0
        self.first_id = partition << 40
        self.sequences = self.steps = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        count = len(ids) // ID_BYTES
        self.pool.append((count, len(self.pool), doc_id, 0, count, memoryview(ids)))
        self.tokens += count

    @staticmethod
    def _cut(piece: tuple, length: int) -> tuple[tuple, tuple]:
        count, order, doc_id, start, total, ids = piece
        return (
            (length, order, doc_id, start, total, ids[: length * ID_BYTES]),
            (count - length, order, doc_id, start + length, total, ids[length * ID_BYTES :]),
        )

    def _fill(self, size: int) -> list[tuple]:
        """Take one window of exactly ``size`` tokens out of the sorted pool, which holds as many."""
        window, gap = [], size
        while gap:
            at = bisect_right(self.pool, gap, key=lambda piece: piece[0])
            if at:
                piece = self.pool.pop(at - 1)
            else:
                piece, rest = self._cut(self.pool.pop(0), gap)
                insort(self.pool, rest, key=lambda piece: piece[0])
            window.append(piece)
            gap -= piece[0]
        self.tokens -= size
        return window

    def pack(self, last: bool) -> None:
        """Pack what is held; unless it is the ``last`` time, tokens that fill no window wait."""
        windows: dict[int, list] = {size: [] for size in self.sizes}
        longest = self.sizes[-1]
        pool = []
        for piece in self.pool:
            while piece[0] > longest:
                window, piece = self._cut(piece, longest)
                windows[longest].append([window])
                self.tokens -= longest
            pool.append(piece)
        self.pool = sorted(pool, key=lambda piece: piece[:2])
        for size, shorter in reversed(list(zip(self.sizes, [0, *self.sizes], strict=False))):
            while self.pool and self.pool[-1][0] > shorter and self.tokens >= size:
                windows[size].append(self._fill(size))
        if last:
            size = longest
            while size >= LAST_SIZE:
                if self.tokens >= size:
                    windows.setdefault(size, []).append(self._fill(size))
                else:
                    size //= 2
            if self.tokens:
                windows.setdefault(longest, []).append(self._fill(self.tokens))
        self.pool = [(*piece[:1], order, *piece[2:]) for order, piece in enumerate(self.pool)]
        for size, found in windows.items():
            self._deal(size, found)

    def _deal(self, size: int, windows: list[list[tuple]]) -> None:
        """Number the windows, deal them to steps of equal attention cost and note their pieces."""
        steps = -(-len(windows) * size // STEP_TOKENS)
        windows.sort(key=lambda window: -sum(piece[0] ** 2 for piece in window))
        for rank, window in enumerate(windows):
            turn, place = divmod(rank, steps)
            step = self.first_id + self.steps + (place if turn % 2 == 0 else steps - 1 - place)
            offset = 0
            for length, _, doc_id, start, total, ids in window:
                self.rows.append((doc_id, start, length, zlib.crc32(ids), total, self.first_id + self.sequences, offset, size, step))
                offset += length
            self.sequences += 1
        self.steps += steps

    def take(self) -> pa.RecordBatch:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        kinds = [pa.int32() if name == "context_size" else pa.int64() for name in names]
        columns = list(zip(*self.rows, strict=True)) or [()] * len(names)
        self.rows = []
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, sizes: tuple[int, ...] = CONTEXT_SIZES) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) and return one row per piece of a document.

    A document is its text's ids and ``end_id``; a null text is empty.  ``start`` is
    the piece's place in its document and ``offset`` its place in the window;
    ``context_size`` is the window's size and ``step_id`` groups windows of one size and
    like attention cost.  The tokenizer must drop white space.  Only the last few tokens of each task can leave a window short.
    Rows without ``doc_id`` and repeated rows are packed like any other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = json_encoder(model.value, keeps_blanks=False), Packer(sizes, TaskContext.get().partitionId())
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row, ids, places in encoder.blocks(batch.column("text")):
                for doc_id, begin, finish in zip(doc_ids[row:], places.tolist(), places[1:].tolist(), strict=False):
                    packer.add(doc_id, ids[begin:finish].tobytes() + end)
                if packer.tokens > BUFFER_TOKENS:
                    packer.pack(last=False)
                    yield packer.take()
        packer.pack(last=True)
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
