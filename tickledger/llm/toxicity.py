"""Toxicity scores from subword embeddings and a linear softmax.

A passage is the average of the vectors of its words' character n-grams, so a
misspelt or inflected word shares most of its vectors with the word it comes
from. Embeddings and softmax are learned jointly. A document is labelled as a
whole, but a few words make it toxic: it is as toxic as its most toxic passage,
in learning as in scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickledger.llm.text_features import ngrams, passages, scored, selected
from tickledger.llm.word_hashes import slices, text_buffer

BUCKETS = 1 << 18
DIMENSIONS = 8
ORDERS = (4, 5, 6)
PASSAGE_BYTES = 256
# N-grams count as telling from these log odds on, with so many imagined documents at the base rate.
LEAST_ODDS = 1.0
PRIOR = 20


def subwords(text: np.ndarray, limits: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of the n-grams that lie in one word, its neighbouring spaces included."""
    space = (text <= 32).astype(np.int64)
    spaces = np.concatenate(([0], np.cumsum(space)))
    for n, bucket in zip(ORDERS, ngrams(text, limits, ORDERS, BUCKETS)):
        starts = max(0, len(text) - n + 1)
        inner = spaces[n - 1 :][:starts] - spaces[1:][:starts]
        bucket[: len(inner)][inner > 0] = 0
        yield bucket


@dataclass
class ToxicityModel:
    """What scoring needs of the trained vectors: each bucket's pull towards toxic."""

    pull: np.ndarray
    bias: float

    def scores(self, text: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """The probability that each row is toxic."""
        cuts, rows = passages(limits, PASSAGE_BYTES)
        sums = np.zeros(len(text) + 1)
        found = np.zeros(len(text) + 1)
        for bucket in subwords(text, limits):
            sums[1:] += self.pull[bucket]
            found[1:] += bucket > 0
        sums, found = np.cumsum(sums)[cuts], np.cumsum(found)[cuts]
        logits = np.diff(sums) / np.maximum(1, np.diff(found)) + self.bias
        return 1 / (1 + np.exp(-np.maximum.reduceat(logits, rows[:-1])))


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 100, rate: float = 0.5) -> ToxicityModel:
    """Learn embeddings and softmax from texts labelled 0 or 1; without both labels, every score is the base rate.

    Vectors start out along one axis, at the log of how much an n-gram raises the
    odds of a toxic document. N-grams that tell too little stay at zero, so that the
    model doesn't learn single documents by heart.
    """
    text, limits = text_buffer(texts)
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), float(np.log(share / (1 - share))))

    cuts, rows = passages(limits, PASSAGE_BYTES)
    of_passage = np.repeat(np.arange(len(toxic)), np.diff(rows))
    sizes = np.zeros(len(cuts) - 1, dtype=np.int64)

    def read() -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
        """The n-grams of some documents at a time, each with its passage."""
        for a, b in slices(limits):
            inside = cuts[rows[a] : rows[b] + 1]
            passage = np.repeat(np.arange(rows[a], rows[b]), np.diff(inside))
            for bucket in subwords(text[limits[a] : limits[b]], limits[a : b + 1] - limits[a]):
                yield bucket, passage, a, b

    met = np.zeros((2, BUCKETS))  # documents of each label with an n-gram
    for bucket, passage, a, b in read():
        sizes += np.bincount(passage[bucket > 0], minlength=len(sizes))
        for i in range(a, b):
            met[int(toxic[i]), np.unique(bucket[limits[i] - limits[a] : limits[i + 1] - limits[a]])] += 1
    sizes = np.maximum(1, sizes)
    odds = np.log((met[1] + PRIOR * share) / (met[0] + PRIOR * (1 - share))) - np.log(share / (1 - share))
    telling = np.abs(odds) >= LEAST_ODDS
    telling[0] = False
    odds[~telling] = 0
    kept = [(bucket[telling[bucket]], passage[telling[bucket]]) for bucket, passage, _, _ in read()]
    codes, owners = (np.concatenate(side).astype(np.int32) for side in zip(*kept))
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    vectors[:, 0] = odds
    vectors[telling, 1:] = np.random.default_rng(7).normal(0, 0.01, (telling.sum(), DIMENSIONS - 1))
    softmax = np.zeros((DIMENSIONS, 2))
    softmax[0] = [-20, 20]
    bias = np.zeros(2)
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    momentum = [0.0, 0.0, 0.0]
    spread = [1e-8, 1e-8, 1e-8]

    for epoch in range(1, epochs + 1):
        direction = softmax[:, 1] - softmax[:, 0]
        pull = vectors @ direction
        means = np.bincount(owners, pull[codes], len(sizes)) / sizes
        top = np.maximum.reduceat(means, rows[:-1])
        if epoch == 1:
            bias[1] = -(top[toxic == 1].mean() + top[toxic == 0].mean()) / 2
        chosen = means >= top[of_passage]
        logits = means + bias[1] - bias[0]
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic[of_passage]) * weight[of_passage] * chosen
        slope = np.bincount(codes, (error / sizes)[owners], BUCKETS)
        steps = [np.outer(slope, direction), np.outer(slope @ vectors, [-1, 1]), np.array([-1, 1]) * error.sum()]
        for i, (part, step, pace) in enumerate(zip((vectors, softmax, bias), steps, (0.02, 1.0, 0.1))):
            momentum[i] = 0.9 * momentum[i] + 0.1 * step
            spread[i] = 0.99 * spread[i] + 0.01 * (step**2).mean()
            part -= rate * pace * momentum[i] / (1 - 0.9**epoch) / np.sqrt(spread[i] / (1 - 0.99**epoch))
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id and score, from 0 to 1 for surely toxic.

    Takes doc_id and text (other columns are ignored), one row for each input
    row in place. A null or empty text scores as a passage without words.
    """
    return scored(documents, model.scores)


def drop_toxic(documents: DataFrame, model: ToxicityModel, least: float) -> DataFrame:
    """The documents, with all their columns, that score less than `least`."""
    return selected(documents, model.scores, lambda score: score < least)
