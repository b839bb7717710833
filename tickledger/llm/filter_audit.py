"""How filters that run one after another share the work, for every order of them.

A document that fails several filters is removed by whichever comes first. The sets
of filters applied so far form a lattice, and an order of filters is a path through
it. Each step of a path is an edge, from one set to the same with one filter more,
and what it removes depends on nothing else: with n filters, the steps of all n!
orders are read from n * 2^(n-1) edges. The number of orders that pass an edge is
that of the paths reaching its start times that of the paths leaving its end.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickledger.session import ensure_checkpoint_dir

FILTERS = "ABCDE"
SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(documents: DataFrame) -> DataFrame:
    """Which of five filters each document fails: doc_id, source and a boolean for each of A to E.

    A: fewer than 50 words. B: less than 65% of the words distinct. C: more than 5%
    of the characters in A-Z. D: one of # $ % & * | occurs. E: a smaller doc_id has
    the same text. Words are runs of characters other than space and the control
    characters 9-13. A null text is an empty one. A null doc_id is neither smaller
    nor larger than any other.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = documents.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    counted = text.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")).select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.length("text").cast("long").alias("n_chars"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    judged = counted.select(
        "doc_id",
        "source",
        (F.col("n_words") < 50).alias("A"),
        (100 * F.col("n_distinct") < 65 * F.col("n_words")).alias("B"),
        (100 * F.col("n_capitals") > 5 * F.col("n_chars")).alias("C"),
        "D",
        "digest",
    ).checkpoint()
    # Copies are summed up by text before they are shuffled; the way back goes by id, so that no text is a hot key.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(firsts, ["doc_id", "digest"], "left").select("doc_id", "source", *"ABCD", copy.alias("E"))


class Lattice:
    """All sets of n filters, as bit masks, and the edges between them."""

    def __init__(self, n: int):
        sets = np.arange(1 << n)
        self.passes = (sets[:, None] & sets[None, :]) == 0  # set of filters x set of failures
        self.reaching, self.leaving = np.zeros(1 << n, dtype=np.int64), np.zeros(1 << n, dtype=np.int64)
        self.reaching[0] = self.leaving[-1] = 1
        edges = [(int(s), f) for s in sets for f in range(n) if not s >> f & 1]
        for s, f in edges:
            self.reaching[s | 1 << f] += self.reaching[s]
        for s, f in reversed(edges):
            self.leaving[s] += self.leaving[s | 1 << f]
        orders = np.array(list(permutations(range(n))))
        self.filter = orders.ravel()
        self.after = np.cumsum(1 << orders, axis=1).ravel()
        self.before = self.after - (1 << self.filter)
        self.start, self.added = map(np.array, zip(*edges))

    def steps(self, counts: np.ndarray) -> dict[str, np.ndarray]:
        """The counts of every step of every order; `counts` has documents, good and toxic ones by set of failures."""
        left = self.passes @ counts
        removed = left[self.before] - left[self.after]
        failing = left[0, 0] - left[1 << self.filter, 0]
        end = self.start | 1 << self.added
        passing = self.reaching[self.start] * self.leaving[end]
        total = np.zeros(self.added.max() + 1, dtype=np.int64)
        np.add.at(total, self.added, passing * (left[self.start, 0] - left[end, 0]))
        return {
            "kept": left[self.after, 0],
            "removed": removed[:, 0],
            "redundant": failing - removed[:, 0],
            "unique_fails": counts[1 << self.filter, 0],
            "good_lost": removed[:, 1],
            "toxic_lost": removed[:, 2],
            "shapley": total[self.filter],
        }


def audit(failures: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes at each step of every order of the filters.

    Takes failures (doc_id, source and a boolean for each one-letter filter) and
    labels (doc_id, quality, toxic). Returns, for each part (a source; null reads
    as empty), order (its letters) and step (from 1), how many documents are kept
    after it and removed by it, fail its filter but were removed before
    (redundant) or fail its filter alone (unique_fails); how many removed ones
    are labelled good and toxic; and the filter's removals summed over all orders
    (shapley). A document labelled twice counts by its lower labels.
    """
    lattice = Lattice(len(filters))
    names = ["".join(order) for order in permutations(filters)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                counts = np.zeros((1 << len(filters), 3), dtype=np.int64)
                for held in part["held"]:
                    counts[held["failed"]] = held["n"], held["good"], held["toxic"]
                columns = {
                    "part": [part["part"]] * len(lattice.filter),
                    "filter_order": np.repeat(names, len(filters)),
                    "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(names)),
                }
                yield pa.RecordBatch.from_pydict(columns | lattice.steps(counts))

    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("toxic").alias("toxic"))
    failed = reduce(lambda a, b: a + b, (F.col(name).cast("int") * (1 << i) for i, name in enumerate(filters)))
    marked = failures.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed.alias("failed")).join(known, "doc_id", "left")
    counts = marked.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    held = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("held"))
    return held.mapInArrow(run, SCHEMA)
