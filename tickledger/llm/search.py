"""Exact BM25 search with many queries over all documents.

Documents are indexed in shards of some megabytes: an inverted index with, for
every term, the highest weight it has in each block of documents. Query terms'
document frequencies are summed over all shards first, so that every shard
scores with the same statistics and merging the shards' results is exact.

A shard finds, for all queries at once, how much each block can score at most
(WAND's upper bound, block by block), and scores a block only for those queries
whose best results so far it might still enter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickledger.llm.word_hashes import words
from tickledger.session import ensure_checkpoint_dir, run_dir

SHARD_BYTES = 4_000_000
BLOCK = 32
QUERY_BYTES = 8_000_000
QUERIES_AT_ONCE = 1000
SATURATION, LENGTH_SHARE = 1.2, 0.75

RESULT = "query_id long, doc_id long, score double"
INDEX = "ids binary, lengths binary, terms binary, bounds binary, rows binary, weights binary"


def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The inverted index of each few megabytes of documents: terms in order, each with its documents and counts."""
    for batch in batches:
        for part in words(batch.column("text"), lower=True, limit=SHARD_BYTES):
            row = np.repeat(np.arange(part.documents), np.diff(part.bounds))
            order = np.lexsort((row, part.hashes))
            term, row = part.hashes[order], row[order]
            new = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (row[1:] != row[:-1])))) if len(row) else np.zeros(0, int)
            counts = np.diff(np.append(new, len(row)))
            terms, bounds = np.unique(term[new], return_index=True)
            ids = batch.column("doc_id").slice(part.first, part.documents).to_numpy(zero_copy_only=False).astype(np.int64)
            held = [ids, np.diff(part.bounds), terms, np.append(bounds, len(new)), row[new].astype(np.int32), counts.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in held], INDEX.replace(" binary", "").split(", "))


def read_shard(row: dict) -> tuple[np.ndarray, ...]:
    kinds = [np.int64, np.int64, np.uint64, np.int64, np.int32, np.int32]
    return tuple(np.frombuffer(row[name], dtype=kind) for name, kind in zip(INDEX.replace(" binary", "").split(", "), kinds))


class Queries:
    """Some queries as sets of terms: which queries hold each term of their common vocabulary."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        self.ids = ids
        term, query = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for part in words(texts, lower=True):
            term.append(part.hashes)
            query.append(part.first + np.repeat(np.arange(part.documents), np.diff(part.bounds)))
        term, query = np.concatenate(term), np.concatenate(query)
        self.terms, number = np.unique(term, return_inverse=True)
        pairs = np.unique(number * np.int64(len(ids) + 1) + query)
        self.holders = pairs % (len(ids) + 1)
        self.bounds = np.searchsorted(pairs // (len(ids) + 1), np.arange(len(self.terms) + 1))

    def shared(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the common terms in the shard's terms and in these."""
        _, theirs, ours = np.intersect1d(terms, self.terms, assume_unique=True, return_indices=True)
        return theirs, ours


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers starts[i], starts[i] + 1, ... of every range, one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Best:
    """The k best documents so far for each of some queries; id -1 and score 0 fill up."""

    def __init__(self, queries: Queries, rarity: np.ndarray, mean_length: float, k: int):
        self.queries, self.rarity, self.mean_length, self.k = queries, rarity, mean_length, k
        self.scores = np.zeros((len(queries.ids), k))
        self.ids = np.full((len(queries.ids), k), -1, dtype=np.int64)

    def add(self, shard: tuple[np.ndarray, ...]) -> None:
        """Search one shard. Scores are sums of 64-bit numbers; only the limits of blocks are rougher, and a bit raised."""
        queries, (ids, lengths, terms, bounds, rows, counts) = self.queries, shard
        theirs, ours = queries.shared(terms)
        sizes, holders = np.diff(bounds)[theirs], np.diff(queries.bounds)[ours]
        if not len(theirs):
            return
        posting = spread(bounds[theirs], sizes)
        row, tf = rows[posting].astype(np.int64), counts[posting]
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths[row] / self.mean_length)
        weight = np.repeat(self.rarity[ours], sizes) * tf * (SATURATION + 1) / (tf + norm)
        # Frequent terms as a dense matrix, the others as pairs of query and document.
        common = sizes * holders > len(ids) * len(queries.ids) // 100
        place = np.cumsum(common) - 1
        in_common = np.repeat(common, sizes)
        dense = np.zeros((common.sum(), -(-len(ids) // BLOCK) * BLOCK))
        dense[np.repeat(place, sizes)[in_common], row[in_common]] = weight[in_common]
        asked = np.zeros((len(queries.ids), common.sum()))
        holder = spread(queries.bounds[ours[common]], holders[common])
        asked[queries.holders[holder], np.repeat(place[common], holders[common])] = 1

        scores = np.zeros((len(queries.ids), dense.shape[1]))
        first = np.cumsum(sizes) - sizes
        rare = np.flatnonzero(~common)
        for some in np.array_split(rare, 1 + int((sizes[rare] * holders[rare]).sum() // 4_000_000)):
            pairs = np.repeat(some, sizes[some])  # each posting meets all queries that hold its term
            at = np.repeat(spread(first[some], sizes[some]), holders[pairs])
            query = queries.holders[spread(queries.bounds[ours[pairs]], holders[pairs])]
            scores += np.bincount(query * dense.shape[1] + row[at], weight[at], scores.size).reshape(scores.shape)
        highest = dense.reshape(len(dense), -1, BLOCK).max(axis=2).astype(np.float32)
        limit = (asked.astype(np.float32) @ highest + scores.reshape(len(scores), -1, BLOCK).max(axis=2)) * 1.0001 + 1e-4
        for block in np.argsort(-limit.max(axis=0)):
            able = np.flatnonzero(limit[:, block] > self.scores[:, -1])
            if not len(able):
                continue
            here = slice(block * BLOCK, min(len(ids), (block + 1) * BLOCK))
            found = scores[able, here] + asked[able] @ dense[:, here]
            joined = np.hstack([self.scores[able], found])
            names = np.hstack([self.ids[able], np.broadcast_to(ids[here], found.shape)])
            names = np.where(joined > 0, names, -1)
            order = np.lexsort((names, -np.round(joined, 4)), axis=1)[:, : self.k]
            self.scores[able] = np.take_along_axis(joined, order, axis=1)
            self.ids[able] = np.take_along_axis(names, order, axis=1)


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that score highest for each query by BM25.

    Both sides have doc_id and text (other columns are ignored; A-Z reads as
    a-z). Returns query_id, rank (from 1), doc_id and score, for documents that
    share a word with the query only; a query's own document is found like any
    other. Equal scores, to four digits, go by the smaller id. Rows without an
    id or text are neither searched nor found.

    Queries are asked in blocks of some megabytes of text, so that what every
    task receives stays small however many there are. Each block's results are
    stored before the next one is asked, and merged once.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    usable = F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    index = documents.where(usable).select("doc_id", "text").mapInArrow(shard, INDEX).checkpoint()

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = read_shard(row)[1]
                yield pa.RecordBatch.from_pydict({"n": [len(lengths)], "words": [int(lengths.sum())]})

    n, n_words = index.mapInArrow(totals, "n long, words long").agg(F.sum("n"), F.sum("words")).first()
    asked = queries.where(usable).select("doc_id", "text")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    results = run_dir(spark, "search")
    spark.createDataFrame([], RESULT).write.parquet(results)
    for block in range(blocks if n else 0):
        rows = asked.where(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if rows.num_rows:
            parts = [rows.slice(at, QUERIES_AT_ONCE) for at in range(0, rows.num_rows, QUERIES_AT_ONCE)]
            found = answers(index, [Queries(part["doc_id"].to_numpy(), part["text"]) for part in parts], n, n_words / n, k)
            found.write.mode("append").parquet(results)
    order = Window.partitionBy("query_id").orderBy(F.round("score", 4).desc(), "doc_id")
    ranked = spark.read.schema(RESULT).parquet(results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "score")


def answers(index: DataFrame, queries: list[Queries], n: int, mean_length: float, k: int) -> DataFrame:
    """The k best documents of every task's shards for some queries."""
    context = index.sparkSession.sparkContext
    vocabulary = np.unique(np.concatenate([part.terms for part in queries]))
    places = [np.searchsorted(vocabulary, part.terms) for part in queries]
    terms = context.broadcast(vocabulary)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms.value), dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                _, _, held, bounds, _, _ = read_shard(row)
                _, theirs, ours = np.intersect1d(held, terms.value, assume_unique=True, return_indices=True)
                found[ours] += np.diff(bounds)[theirs]
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": at, "n": found[at]})

    counts = index.mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(vocabulary))
    held[counts["term"].to_numpy()] = counts["n"].to_numpy()
    rarity = np.log1p((n - held + 0.5) / (held + 0.5))
    sent = context.broadcast([(part, rarity[place]) for part, place in zip(queries, places)])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(part, rare, mean_length, k) for part, rare in sent.value]
        for batch in batches:
            for row in batch.to_pylist():
                held = read_shard(row)
                for part in best:
                    part.add(held)
        for part in best:
            found = part.ids.ravel() >= 0
            query = np.repeat(part.queries.ids, k)
            yield pa.RecordBatch.from_pydict(
                {"query_id": query[found], "doc_id": part.ids.ravel()[found], "score": part.scores.ravel()[found]}
            )

    return index.mapInArrow(ask, RESULT)
