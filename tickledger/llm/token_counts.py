"""Token counts of whole texts without making their ids.

For a sentencepiece model none of whose pieces holds a word mark after another
character, a text's words are encoded independently. Each distinct word is
counted once, and a document's count is the sum over its word frequencies.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tickledger.llm.byte_pairs import text_slices

# Distinct words a worker remembers before it starts afresh: about 100 MB.
MEMORY = 800_000

_MARK = "▁"  # stands for a space in pieces; written out in a text it means the same
_WORD = re.compile(f"[ {_MARK}]*[^ {_MARK}]+|[ {_MARK}]+")


class PieceCounter:
    """Counts the pieces of texts under one sentencepiece model."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(_MARK in piece.lstrip(_MARK) for piece in pieces):
            raise ValueError(f"{path} has pieces that reach across words")
        if self.model.encode("a  b", out_type=str) == self.model.encode("a b", out_type=str):
            raise ValueError(f"{path} drops white space, so its words can't be counted alone")
        # A space that ends a text stands alone, where an empty text has no pieces.
        self.last_space = len(self.model.encode("a ")) - len(self.model.encode("a"))
        self.known = {"": self.last_space}

    def words(self, text: str) -> list[str]:
        """Cut a text before each space that follows another character, without that space.

        The model itself puts a space before whatever it encodes.
        """
        if text[0] in f" {_MARK}" or "  " in text or f"{_MARK} " in text or f" {_MARK}" in text:
            first, *rest = _WORD.findall(text)
            return [first, *(word[1:] for word in rest)]
        return text.split(" ")

    def count(self, texts: list[str]) -> list[int]:
        """The number of pieces of each text. Words not met before are encoded in one call for all texts."""
        if len(self.known) > MEMORY:
            self.known = {"": self.last_space}
        known = self.known
        frequencies = [Counter(self.words(text)) if text else {} for text in texts]
        new = [word for word in set().union(*frequencies) if word not in known]
        known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        return [sum([known[word] * n for word, n in words.items()]) for words in frequencies]


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    """One counter per model file and worker process."""
    return PieceCounter(path)


def count_tokens(documents: DataFrame, model: str) -> DataFrame:
    """Count the tokens of every whole text, without begin and end tokens.

    Takes doc_id and text (other columns are ignored) and returns doc_id,
    n_bytes (UTF-8) and n_tokens, one row for each input row in place. A null
    or empty text has zero of both. The model file must be readable on every
    executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                n_bytes = pa.array([len(text.encode()) for text in texts], pa.int64())
                n_tokens = pa.array(counter(model).count(texts), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
