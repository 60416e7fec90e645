"""Quality classifier: regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clicklens.llm.text_blocks import TextBlock, text_blocks

#: Share of the class covariance that is replaced by the covariance within both classes together.
SHRINKAGE = 0.1
#: Variance added to every statistic, as a share of its variance over both classes.
RIDGE = 0.01
MIN_VARIANCE = 1e-4
#: Words at which a text's statistics count by half; the fewer, the closer its score is to the prior.
HALF_WORDS = 20

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".,;:?'\"()-"]] = True
_OTHER = ~(_LETTER | _DIGIT | _STOP)
_OTHER[[9, 10, 11, 12, 13, 32]] = False

STATISTICS = ("length", "word_length", "upper", "digits", "stops", "symbols", "lone_symbols", "distinct", "repeats", "line_words")


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Logit of a share, kept finite by half a count on either side."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def statistics(block: TextBlock) -> np.ndarray:
    """One row of transformed statistics per text; a text without words has well-defined values too."""
    begins, ends = block.words
    first = block.first_words()
    words = np.diff(first)
    row = np.repeat(np.arange(block.rows), words)

    def count(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[block.data])])
        return np.diff(sums[block.starts])

    def of_words(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(row[chosen], minlength=block.rows)

    hashes = block.word_hashes
    # a block has under 2**20 texts, as each takes a byte at least
    keys = np.sort(row.astype(np.uint64) << np.uint64(43) | hashes >> np.uint64(21))
    distinct = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]] >> np.uint64(43)
    repeats = np.zeros(len(row), dtype=bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    letters = np.concatenate([[0], np.cumsum(_LETTER[block.data] | _DIGIT[block.data])])
    chars = np.bincount(row, weights=ends - begins, minlength=block.rows)
    line_ends = np.concatenate([[0], np.cumsum(block.data == 10)])
    return np.column_stack(
        [
            np.log1p(words),
            np.log((chars + 5) / (words + 1)),
            _share(count(_UPPER), count(_LETTER)),
            _share(count(_DIGIT), chars),
            _share(count(_STOP), chars),
            _share(count(_OTHER), chars),
            _share(of_words(letters[ends] == letters[begins]), words),
            _share(np.bincount(distinct.astype(np.int64), minlength=block.rows), words),
            _share(of_words(repeats), words),
            np.log((words + 1) / np.diff(line_ends[block.starts])),
        ]
    )


@dataclass
class QualityModel:
    """Log priors, log density factors, means and inverse Cholesky factors of the classes; class 1 is good text."""

    priors: np.ndarray
    densities: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> QualityModel:
        """From the number of texts, the sums of statistics and of their products, by class.

        A class without texts gets the other's shape, so the score is then the prior alone.
        """
        size = sums.shape[1]
        total = max(counts.sum(), 1)
        means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], sums.sum(0) / total)
        scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = scatter.sum(0) / total
        whole = products.sum(0) / total - np.outer(sums.sum(0), sums.sum(0)) / total**2
        spread = np.diag(np.maximum(np.diag(whole) * RIDGE, MIN_VARIANCE))
        densities, whiteners = [], []
        for count, own in zip(counts, scatter, strict=True):
            weight = SHRINKAGE if count > size else 1
            factor = np.linalg.cholesky((1 - weight) * own / max(count, 1) + weight * pooled + spread)
            whiteners.append(np.linalg.inv(factor))
            densities.append(-np.log(np.diag(factor)).sum())
        return cls(np.log((counts + 1) / (total + 2)), np.array(densities), means, np.array(whiteners))

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good text, from the difference of the classes' log densities."""
        words = np.expm1(values[:, 0])
        bad, good = (
            density - 0.5 * (((values - mean) @ whitener.T) ** 2).sum(axis=1)
            for density, mean, whitener in zip(self.densities, self.means, self.whiteners, strict=True)
        )
        odds = (bad - good) * words / (words + HALF_WORDS) + self.priors[0] - self.priors[1]
        return 1 / (1 + np.exp(np.clip(odds, -500, 500)))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every text, which has no other input."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for block in text_blocks(batch):
                values = statistics(block)
                yield pa.record_batch([ids.slice(block.first_row, block.rows), *map(pa.array, values.T)], ["doc_id", *STATISTICS])

    return docs.select("doc_id", "text").mapInArrow(scan, ", ".join(["doc_id bigint", *(f"{name} double" for name in STATISTICS)]))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all ``docs`` that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers; other labels are left out.

    The classes' sums are added up by Spark, so any number of labelled texts will do.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int"))
    rows = document_statistics(docs).join(known, "doc_id")
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = rows.groupBy("quality").agg(
        F.count("*"),
        *[F.sum(name) for name in STATISTICS],
        *[F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs],
    )
    counts, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for kind, count, *values in found.collect():
        counts[kind], sums[kind] = count, values[:size]
        for (i, j), value in zip(pairs, values[size:], strict=True):
            products[kind, i, j] = products[kind, j, i] = value
    return QualityModel.fit(counts, sums, products)


def with_score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with ``column``, the probability that a text is good; it replaces a column of that name.

    Null and empty texts are scored by their statistics like any other text.
    """
    docs = docs.drop(column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.score(statistics(block)) for block in text_blocks(batch)]
            scores = pa.array(np.concatenate(parts) if parts else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])

    return docs.mapInArrow(scan, StructType([*docs.schema.fields, StructField(column, DoubleType())]))
