"""Document quality by attention-based multiple-instance learning.

Labels say whether a whole document is good, not which part makes it so. Every
passage is encoded on its own; a gated attention network, learned from the
document labels, weighs the passages, and the weighted sum of their encodings is
what gets scored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickledger.llm.text_features import ngram_counts, passages, scored, selected
from tickledger.llm.word_hashes import slices, text_buffer

BUCKETS = 513
PASSAGE_BYTES = 1024
HIDDEN = 24
GATE = 12


def describe(text: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Features of passages: kinds of characters, repetition, and frequent byte pairs and triples."""
    sizes = np.maximum(1, np.diff(limits))[:, None]
    kinds = np.zeros(256, dtype=np.int64)
    kinds[65:91], kinds[97:123], kinds[48:58], kinds[128:] = 1, 2, 3, 4
    kinds[[9, 10, 11, 12, 13, 32]] = 5
    kinds[[44, 46, 45, 39]] = 6
    kinds[33:48][kinds[33:48] == 0] = 7
    rows = len(limits) - 1
    row = np.repeat(np.arange(rows, dtype=np.int64) * 8, np.diff(limits))
    shares = np.bincount(row + kinds[text], minlength=rows * 8).reshape(rows, 8) / sizes
    grams = ngram_counts(text, limits, (2, 3), BUCKETS) / sizes
    # A few n-grams make up most of a passage that says one thing over and over.
    repetition = np.sqrt((grams**2).sum(axis=1, keepdims=True))
    return np.hstack([np.sqrt(shares), 4 * repetition, np.sqrt(grams), np.log1p(sizes) / 7]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages x, of which document i has rows[i]:rows[i + 1]."""
        w = self.weights
        code = np.tanh(x @ w["encode"] + w["encode0"])
        signal, gate = np.tanh(code @ w["signal"]), sigmoid(code @ w["gate"])
        need = (signal * gate) @ w["attend"]
        counts = np.diff(rows)
        need = np.exp(need - np.repeat(np.maximum.reduceat(need, rows[:-1]), counts))
        attention = need / np.repeat(np.add.reduceat(need, rows[:-1]), counts)
        document = np.add.reduceat(attention[:, None] * code, rows[:-1], axis=0)
        score = sigmoid(document @ w["judge"] + w["judge0"])
        return {"code": code, "signal": signal, "gate": gate, "attention": attention, "document": document, "score": score}

    def scores(self, text: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """The probability that each row is of good quality."""
        cuts, rows = passages(limits, PASSAGE_BYTES)
        return self.forward(describe(text, cuts), rows)["score"].astype(np.float64)


def train(texts: pa.Array, good: np.ndarray, epochs: int = 250, rate: float = 0.01, decay: float = 1e-4) -> QualityModel:
    """Learn from texts labelled 0 or 1 by gradient descent over all of them; without any, every score is 0.5."""
    text, limits = text_buffer(texts)
    cuts, rows = passages(limits, PASSAGE_BYTES)
    parts = [cuts[rows[a] : rows[b] + 1] for a, b in slices(limits)]
    x = np.vstack([describe(text[:0], limits[:1]), *(describe(text[part[0] : part[-1]], part - part[0]) for part in parts)])
    random = np.random.default_rng(11)
    w = {
        "encode": random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
        "encode0": np.zeros(HIDDEN),
        "signal": random.normal(0, HIDDEN**-0.5, (HIDDEN, GATE)),
        "gate": random.normal(0, HIDDEN**-0.5, (HIDDEN, GATE)),
        "attend": random.normal(0, GATE**-0.5, GATE),
        "judge": random.normal(0, HIDDEN**-0.5, HIDDEN),
        "judge0": np.zeros(1),
    }
    model = QualityModel({k: v.astype(np.float32) for k, v in w.items()})
    w = model.weights
    if not len(good):
        w["judge"][:] = 0
        return model
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    spread = {k: np.zeros_like(v) for k, v in w.items()}
    counts = np.diff(rows)
    for epoch in range(1, epochs + 1):
        at = model.forward(x, rows)
        code, signal, gate, attention = at["code"], at["signal"], at["gate"], at["attention"]
        error = ((at["score"] - good) / len(good)).astype(np.float32)
        of_passage = np.repeat(error, counts)
        pull = code @ w["judge"]
        expected = np.repeat(np.add.reduceat(attention * pull, rows[:-1]), counts)
        need = of_passage * attention * (pull - expected)
        to_signal = need[:, None] * w["attend"] * gate * (1 - signal**2)
        to_gate = need[:, None] * w["attend"] * signal * gate * (1 - gate)
        to_code = (of_passage * attention)[:, None] * w["judge"] + to_signal @ w["signal"].T + to_gate @ w["gate"].T
        to_code *= 1 - code**2
        slopes = {
            "encode": x.T @ to_code,
            "encode0": to_code.sum(axis=0),
            "signal": code.T @ to_signal,
            "gate": code.T @ to_gate,
            "attend": (signal * gate).T @ need,
            "judge": at["document"].T @ error,
            "judge0": error.sum(keepdims=True),
        }
        for k, slope in slopes.items():
            slope = slope + decay * w[k]
            mean[k] += 0.1 * (slope - mean[k])
            spread[k] += 0.01 * (slope**2 - spread[k])
            w[k] -= rate * mean[k] / (1 - 0.9**epoch) / (np.sqrt(spread[k] / (1 - 0.99**epoch)) + 1e-8)
    return model


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: doc_id and score, from 0 to 1 for surely good.

    Takes doc_id and text (other columns are ignored), one row for each input
    row in place. A null or empty text scores as one empty passage.
    """
    return scored(documents, model.scores)


def keep_good(documents: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The documents, with all their columns, that score `least` or more."""
    return selected(documents, model.scores, lambda score: score >= least)
