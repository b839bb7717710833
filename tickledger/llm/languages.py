"""Language identification in two steps: the family first, then the language within it.

Related languages share much of their spelling, so telling them apart needs
other features than telling families apart. Linear support vector machines
choose the family, one for each pair of families, and then the language, one
for each pair of languages in the family.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickledger.llm.text_features import ngram_counts
from tickledger.llm.word_hashes import slices, text_buffer

UNKNOWN = "und"
BUCKETS = 4097
ORDERS = (1, 2, 3)

# Families by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def features(text: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Frequencies of byte n-grams, damped and scaled to length 1."""
    x = np.sqrt(ngram_counts(text, limits, ORDERS, BUCKETS))
    return x / np.maximum(1e-9, np.linalg.norm(x, axis=1, keepdims=True))


def support_vector_machine(x: np.ndarray, y: np.ndarray, epochs: int = 200, decay: float = 1e-3) -> np.ndarray:
    """Weights, bias last, of a linear machine for y in {-1, 1}: averaged subgradient steps on the hinge loss."""
    importance = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    y = y.astype(np.float32)
    weights, average = np.zeros(x.shape[1] + 1, dtype=np.float32), np.zeros(x.shape[1] + 1, dtype=np.float32)
    for epoch in range(1, epochs + 1):
        pull = importance * y * (y * (x @ weights[:-1] + weights[-1]) < 1)
        slope = np.float32(decay) * weights - np.append(pull @ x, pull.sum())
        weights -= slope / np.float32(decay * (epoch + 10))
        average += (weights - average) * np.float32(2 / (epoch + 1))
    return average


@dataclass
class LanguageModel:
    """One machine for each pair of families and each pair of languages in a family."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray]

    def vote(self, x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Of `names`, the number of the one with most pairs won (then by margin), and its least sure win."""
        wins, margins = np.zeros((len(x), len(names))), np.zeros((len(x), len(names)))
        least = np.full((len(x), len(names)), np.inf)
        for i, j in combinations(range(len(names)), 2):
            machine = self.machines[names[i], names[j]]
            margin = x @ machine[:-1] + machine[-1]
            for k, sign in ((i, 1), (j, -1)):
                wins[:, k] += sign * margin > 0
                margins[:, k] += np.clip(sign * margin, -1, 1)
                least[:, k] = np.minimum(least[:, k], sign * margin)
        best = np.argmax(wins + margins / (2 * len(names)), axis=1)
        return best, least[np.arange(len(x)), best]

    def predict(self, text: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and how sure it is, from 0 to 1."""
        x = features(text, limits)
        names = sorted(self.families)
        if not names:
            return np.full(len(x), UNKNOWN, dtype=object), np.zeros(len(x))
        family, sure = self.vote(x, names)
        language = np.empty(len(x), dtype=object)
        for k, name in enumerate(names):
            at = np.flatnonzero(family == k)
            members = self.families[name]
            best, margin = self.vote(x[at], members)
            language[at] = np.array(members, dtype=object)[best]
            sure[at] = np.minimum(sure[at], margin)
        return language, 1 / (1 + np.exp(-3 * np.clip(sure, -10, 10)))


def train(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Learn from texts and their languages; without any, every text is "und" with score 0."""
    data, limits = text_buffer(texts)
    parts = [features(data[limits[a] : limits[b]], limits[a : b + 1] - limits[a]) for a, b in slices(limits)]
    x = np.vstack([features(data[:0], limits[:1]), *parts])
    families: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        families.setdefault(family_of(language), []).append(language)
    labels = np.array(languages)
    of_family = np.array([family_of(language) for language in languages])
    machines = {}
    for names, known in [(sorted(families), of_family), *((members, labels) for members in families.values())]:
        for a, b in combinations(names, 2):
            at = np.flatnonzero((known == a) | (known == b))
            machines[a, b] = support_vector_machine(x[at], np.where(known[at] == a, 1.0, -1.0))
    return LanguageModel(families, machines)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred and score.

    Takes doc_id and text (other columns are ignored), one row for each input
    row in place. A text that is null or has no letter is "und" with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffer(batch.column("text"))
            for a, b in slices(bounds):
                part = batch.slice(a, b - a)
                languages, scores = model.predict(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                blank = [not any(map(str.isalpha, text or "")) for text in part.column("text").to_pylist()]
                languages[blank], scores[blank] = UNKNOWN, 0.0
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
