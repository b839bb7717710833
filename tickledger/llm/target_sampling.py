"""Sampling of documents that resemble a target collection, by importance weights.

Words are hashed to buckets. A bucket's gain is the log ratio of its share in the
target texts to its share in all documents, and a document's weight is the sum of
its words' gains. Random noise drawn from each id turns the best scores into a
sample without replacement, in which a document's chance follows its weight.

The lowest score drawn is found without sorting all documents: a quantile sketch
brackets it, exact counts outside the bracket prove it right or widen it, and
only the documents in the bracket are sorted.
"""

import math
import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickledger.llm.word_hashes import slices, text_buffer
from tickledger.session import ensure_checkpoint_dir

BUCKETS = 10_000

# Words of lower-cased UTF-8: digits, letters and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def features(text: bytes, longest: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the buckets of its runs of up to `longest` words."""
    words = _WORD.findall(text.lower())
    runs = [words] + [[b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] for n in range(2, longest + 1)]
    sizes = list(map(len, runs))
    codes = np.fromiter((crc32(run) for same in runs for run in same), np.uint32, sum(sizes))
    return len(words), codes % BUCKETS


def _each_text(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, np.ndarray]]]]:
    for batch in batches:
        data, bounds = text_buffer(batch.column("text"))
        for a, b in slices(bounds):
            part = data[bounds[a] : bounds[b]].tobytes()
            limits = (bounds[a : b + 1] - bounds[a]).tolist()
            yield batch.slice(a, b - a), [features(part[i:j], longest) for i, j in zip(limits, limits[1:])]


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for _, found in _each_text(batches, longest):
            total += np.bincount(np.concatenate([codes for _, codes in found]), minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    summed = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in summed.collect():
        counts[row.bucket] = row.n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())],
        dtype=np.int64,
    )


def weigh(documents: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _each_text(batches, longest):
            columns = {
                "doc_id": part.column("doc_id"),
                "n_words": pa.array([n for n, _ in found], pa.int64()),
                "n_features": pa.array([len(codes) for _, codes in found], pa.int64()),
                "weight": pa.array([int(gain[codes].sum()) for _, codes in found], pa.int64()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Thousandths of a Gumbel variable that follows from the seed and doc_id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Number rows in order, from 1, in a column `number`; every task sorts and numbers its own range."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = placed.withColumn("range", F.shiftright("place", 33)).checkpoint()
    sizes = sorted(placed.groupBy("range").count().collect())  # one row per task
    before = accumulate((size for _, size in sizes), initial=0)
    starts = rows.sparkSession.createDataFrame([(range_, n) for (range_, _), n in zip(sizes, before)], "range long, before long")
    number = F.col("before") + F.col("place") - F.shiftleft("range", 33) + 1
    return placed.join(F.broadcast(starts), "range").withColumn("number", number).drop("range", "place", "before")


def lowest_drawn(scores: DataFrame, n: int, drawn: int, order: list[Column]) -> tuple[int, int]:
    """Score and doc_id of the last of the `drawn` highest of `n` scores."""
    share, margin = 1 - drawn / n, 0.0005
    while True:
        ends = [max(0.0, share - margin), min(1.0, share + margin)]
        low, high = scores.agg(F.percentile_approx("score", ends, 10_000)).first()[0]
        above, reached = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < drawn <= reached:
            break
        margin *= 8
    bracket = scores.where(F.col("score").between(low, high)).select("score", "doc_id")
    return tuple(numbered(bracket, *order).where(F.col("number") == drawn - above).select("score", "doc_id").first())


def sample_like(
    documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, seed: int = 2024
) -> DataFrame:
    """Draw `percent` percent of the documents, those more likely that resemble the target texts.

    Takes documents (doc_id, text) and target (text); other columns are ignored.
    Features are runs of 1 to `longest` words, A-Z read as a-z, each as often as
    it occurs. Returns for each row doc_id, n_features, weight, score and rank:
    1, 2, 3... from the highest score drawn, equal ones by the smaller doc_id,
    and null for the others. Only documents of at least `min_words` words take
    part. A null or empty text has no features and weight 0. A row with a null
    doc_id has no score and is never drawn; rows that repeat an id are documents
    of their own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    gain = gains(bucket_counts(documents, longest), bucket_counts(target, longest))
    weighed = weigh(documents, gain, longest).withColumn("score", F.col("weight") + noise(seed)).checkpoint()
    columns = ["doc_id", "n_features", "weight", "score"]
    usable = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    scores = weighed.where(usable)
    n = scores.count()
    drawn = percent * n // 100
    if not drawn:
        return weighed.select(*columns, F.lit(None).cast("long").alias("rank"))
    order = [F.col("score").desc(), F.col("doc_id")]
    score, doc_id = lowest_drawn(scores, n, drawn, order)
    reached = usable & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id)))
    ranked = numbered(weighed.where(reached).select(columns), *order, F.col("n_features"), F.col("weight"))
    rank = F.when(F.col("number") <= drawn, F.col("number")).alias("rank")
    return ranked.select(*columns, rank).union(weighed.where(~reached).select(*columns, F.lit(None).cast("long")))
