"""Sampling by resemblance against scoring and sorting every document in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickledger.llm import target_sampling
from tickledger.llm.target_sampling import lowest_drawn, numbered, sample_like


def buckets(text: str | None, longest: int) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(documents: list[tuple], target: list[tuple], longest: int, percent: int) -> list[tuple]:
    found = [(doc_id, *buckets(text, longest)) for doc_id, text, *_ in documents]
    source = Counter(code for _, _, codes in found for code in codes)
    wanted = Counter(code for text, *_ in target for code in buckets(text, longest)[1])
    s, t = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    scored, drawable = [], []
    for doc_id, n, codes in found:
        weight = sum(math.floor(1000 * math.log((wanted[c] + 1) * s / ((source[c] + 1) * t))) for c in codes)
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if n >= 20:
                drawable.append((-score, doc_id, len(scored)))
        scored.append((doc_id, len(codes), weight, score))
    drawn = sorted(drawable)[: percent * len(drawable) // 100]
    rank = {at: i for i, (_, _, at) in enumerate(drawn, 1)}
    return [(*row, rank.get(i)) for i, row in enumerate(scored)]


def rows() -> list[tuple]:
    random = np.random.default_rng(3)
    words = [f"word{i}" for i in range(200)] + ["Straße", "文字", "x1", "É"]
    texts = [" ".join(random.choice(words, random.integers(15, 80))) for _ in range(150)]
    texts += [None, "", "--- !!", "one", "WORD1 " * 30, "word1\x1fword2-" * 5000]
    found = [(7 * i, text, i) for i, text in enumerate(texts)]
    return [*found, found[3], found[3], (None, texts[0], 0), (None, None, None)]


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 50), (1, 100), (1, 0)])
def test_sample_equals_sorting_all(spark, longest, percent):
    target = [("word1 word2 word3 " * 10, 1), ("Straße word5", 1), (None, 2)]
    documents = spark.createDataFrame(rows(), "doc_id long, text string, score int").repartition(5)
    found = sample_like(documents, spark.createDataFrame(target, "text string, place int"), percent, longest=longest)
    key = lambda row: tuple((value is None, value) for value in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(rows(), target, longest, percent), key=key)


def test_no_documents_or_no_target(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sample_like(empty, empty).collect() == []
    some = spark.createDataFrame(rows()[:100], "doc_id long, text string, n int")
    assert sorted(map(tuple, sample_like(some, empty).where("rank IS NOT NULL").collect())) == [
        row for row in expected(rows()[:100], [], 1, 10) if row[-1]
    ]


def test_cutoff_among_equal_scores(spark):
    """Thousands of equal scores around the cutoff: the smaller ids are drawn."""
    scores = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("score")).checkpoint()
    order = [F.col("score").desc(), F.col("doc_id")]
    ordered = sorted(((-(i % 3), i) for i in range(20_000)))
    for drawn in (1, 6_666, 6_667, 10_000, 20_000):
        assert lowest_drawn(scores, 20_000, drawn, order) == (-ordered[drawn - 1][0], ordered[drawn - 1][1])
    numbers = numbered(scores, *order).orderBy("number").collect()
    assert [(-row.score, row.doc_id) for row in numbers] == ordered
    assert [row.number for row in numbers] == list(range(1, 20_001))


def test_gains_follow_shares():
    source, target = np.zeros(10_000, dtype=np.int64), np.zeros(10_000, dtype=np.int64)
    source[:2], target[1] = 10_000, 10_000
    gain = target_sampling.gains(source, target)
    assert gain[1] > 0 > gain[0]
