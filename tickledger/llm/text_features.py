"""Byte n-grams of texts as hashed features, and bounded labelled samples to learn from."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickledger.llm.word_hashes import slices, text_buffer

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def ngrams(text: np.ndarray, limits: np.ndarray, orders: tuple[int, ...], buckets: int) -> Iterator[np.ndarray]:
    """For each order n, the bucket of the n-gram that starts at each byte; A-Z read as a-z.

    Bucket 0 stands for "no n-gram here": those that would run over the end of
    a row (rows are given by `limits` in the text) fall into it.
    """
    letters = _LOWER[text]
    code = np.zeros(len(text), dtype=np.uint32)
    ends = limits[1:]
    for n in range(1, max(orders) + 1):
        code = code * np.uint32(0x01000193)
        code[: max(0, len(text) - n + 1)] += letters[n - 1 :] + np.uint32(1)
        if n in orders:
            mixed = code ^ (code >> np.uint32(15))
            bucket = (mixed * np.uint32(0x85EBCA6B) >> np.uint32(8)) % np.uint32(buckets - 1) + np.uint32(1)
            for back in range(1, n):
                at = ends - back
                bucket[at[at >= 0]] = 0
            yield bucket


def ngram_counts(text: np.ndarray, limits: np.ndarray, orders: tuple[int, ...], buckets: int) -> np.ndarray:
    """How often each row has an n-gram in each bucket: rows x buckets, without bucket 0."""
    rows = len(limits) - 1
    row = np.repeat(np.arange(rows, dtype=np.int64) * buckets, np.diff(limits))
    counts = np.zeros(rows * buckets, dtype=np.float32)
    for bucket in ngrams(text, limits, orders, buckets):
        counts += np.bincount(row + bucket, minlength=rows * buckets)
    return counts.reshape(rows, buckets)[:, 1:]


def passages(limits: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each row into passages of about equal length, at most `size` bytes.

    A short last passage would be judged by a word or two.
    Returns the passages' limits in the text and, for each row, its passages'
    bounds. An empty row has one empty passage.
    """
    lengths = np.diff(limits)
    counts = np.maximum(1, -(-lengths // size))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    inside = within * np.repeat(lengths, counts) // np.repeat(counts, counts)
    return np.append(np.repeat(limits[:-1], counts) + inside, limits[-1]), bounds


def share_of(key: str) -> Column:
    """A number from 0 up to 1 that looks random but is always the same for one key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("share"), F.col(key)), 11) / F.lit(float(1 << 53))


def per_class(rows: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """A sample of about `size` rows of each label, or all where there are fewer.

    Which rows are taken depends on their keys alone. The labels themselves
    must be few, since their counts are held by the driver.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    taken = F.lit(False)
    for value, n in counts:
        taken = taken | ((F.col(label) == F.lit(value)) & (share_of(key) < min(1.0, size / n)))
    return rows.where(taken)


def scored(documents: DataFrame, scores: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """doc_id and score of every document; `scores` takes the bytes of some texts and their limits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffer(batch.column("text"))
            found = [scores(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]) for a, b in slices(bounds)]
            score = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), score], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def selected(documents: DataFrame, scores: Callable[[np.ndarray, np.ndarray], np.ndarray], keep: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The documents, with all their columns, for whose scores `keep` is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffer(batch.column("text"))
            for a, b in slices(bounds):
                kept = keep(scores(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]))
                yield batch.slice(a, b - a).filter(pa.array(kept))

    return documents.mapInArrow(run, documents.schema)
