"""Token ids of texts in Parquet files that allow reading single documents, columns or ranges.

Documents are written in ascending order of ``doc_id``, each file holding one stretch of
them, so row-group and page statistics of ``doc_id`` lead a reader to the pages it needs.
Ids are a list column with dictionary encoding; document numbers and places are delta-encoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.word_encoder import ID_BYTES, json_encoder

#: Small row groups and pages, so that a reader of few documents reads little more than them.
ROW_GROUP_BYTES = 1 << 25
PAGE_BYTES = 1 << 18
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.size": PAGE_BYTES,
    # the second version of the format stores numbers without a dictionary as deltas
    **{f"parquet.enable.dictionary#{name}": "false" for name in ("doc_id", "start_in_part", "n_tokens")},
}


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, fields: Sequence[str] = (), keeps_blanks: bool = True
) -> None:
    """Encode all ``docs`` (``doc_id``, ``text``) and write their ids below the new ``folder``.

    A document is its text's ids and ``end_id``; a null text is empty.  The columns named in
    ``fields`` are kept beside the ids, as fields of one column, so that no name can clash.
    Rows without ``doc_id`` come first; rows that share one are in the order of a hash of
    their texts.  ``keeps_blanks`` is false for tokenizers that drop white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = json_encoder(model.value, keeps_blanks), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, ids, places in encoder.blocks(batch.column("text")):
                rows = len(places) - 1
                ends = places + np.arange(rows + 1)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.insert(ids, places[1:], end_id).view(np.int32)))
                columns = {
                    "doc_id": batch.column("doc_id").slice(row, rows).cast(pa.int64()),
                    "part": pa.array(np.full(rows, part, np.int32)),
                    "start_in_part": pa.array(start + ends[:-1]),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids": lists,
                }
                if fields:
                    columns["fields"] = batch.column("fields").slice(row, rows)
                start += int(ends[-1])
                yield pa.RecordBatch.from_pydict(columns)

    kept = docs.select("doc_id", "text", *([F.struct(*[F.col(f"`{name}`") for name in fields]).alias("fields")] if fields else []))
    order = ["doc_id", F.xxhash64("text")]
    schema = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
    if fields:
        schema += f", fields {kept.schema['fields'].dataType.simpleString()}"
    coded = kept.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, schema)
    coded.write.options(**FILE_OPTIONS).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What :func:`write_token_files` wrote: a row per document with ``doc_id``, ``start``, ``n_tokens``, ``ids`` and ``fields``.

    ``start`` is the number of ids in all documents before.  Only columns that are used are read.
    """
    rows = spark.read.parquet(folder)
    # one row for each file
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    placed = rows.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("start_in_part"))
    return placed.select("doc_id", "start", "n_tokens", "ids", *[name for name in rows.columns if name == "fields"])


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
            ends = (lists.offsets.to_numpy() * ID_BYTES).tolist()
            sums = [zlib.crc32(data[begin:end]) for begin, end in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(check, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
