"""Byte-pair encoding and decoding of whole texts with a byte-level BPE vocabulary.

Merging can join two bytes only if some token holds them side by side, so a
byte pair that no token contains is a certain cut: the fragments on either side
are encoded on their own and their ids put one after the other. Texts are cut
this way at line breaks. Long lines are also cut at spaces, where the vocabulary's
rule splits them anyway. A short line of Latin text is encoded at once; in others,
each piece that the rule splits off is cut at every such pair. Each worker remembers the ids of recent lines and
pieces, so what documents share, from words to whole copies, is encoded once.

Ids travel as binary: little-endian unsigned 32-bit integers, one after another.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickledger.llm.word_hashes import slices, text_buffer

# Lines and pieces a worker remembers before it starts afresh, and the longest of them: at most 200 MB.
REMEMBERED_LINES, LINE_LENGTH = 20_000, 1_000
REMEMBERED_PIECES, PIECE_LENGTH = 200_000, 50

# How byte-level BPE splits text before merging: contractions, words, numbers,
# other signs (each with one leading space) and white space.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_BEYOND_LATIN = re.compile("[^\\x00-\u024f]")


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabulary files.

    Visible Latin-1 characters stand for themselves; the other 68 bytes are
    written as the characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class BytePairCodec:
    """Encodes texts to packed ids and back, like the library the vocabulary file is for."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, split = settings["model"], settings["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or settings["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if all(c in alphabet for c in token)}
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        for content in self.special:
            ranks.pop(content.encode(), None)
        self.tokens = {i: token for token, i in ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        self._packed = {i: pack_ids([i]) for i in self.tokens}
        self.joined = np.zeros(1 << 16, dtype=bool)
        for token in ranks:
            for a, b in zip(token, token[1:]):
                self.joined[a << 8 | b] = True
        self.joined = self.joined.tolist()
        merger = tiktoken.Encoding("pieces", pat_str=_SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})._core_bpe
        self._merge, self._encode_short = merger.encode_single_piece, merger.encode_ordinary
        self._library_split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self._alphabet = alphabet
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._lines: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def certain_cut(self, before: str, after: str) -> bool:
        """True if a text can be cut between two characters: the first visible, no token joining them."""
        return not before.isspace() and not self.joined[before.encode()[-1] << 8 | after.encode()[0]]

    def lines(self, text: str) -> list[str]:
        """Cut a text before each line break that is a certain cut, and long lines at spaces."""
        breaks = [m.start() for m in re.finditer("\n", text)]
        cuts = [i for i in breaks if i and self.certain_cut(text[i - 1], "\n")]
        return [part for a, b in zip([0, *cuts], [*cuts, len(text)]) for part in self._parts(text, a, b)]

    def _parts(self, text: str, start: int, end: int) -> Iterator[str]:
        """Cut a line before spaces that follow a visible character, as long as parts of at most LINE_LENGTH can be had."""
        while end - start > LINE_LENGTH:
            cut = text.rfind(" ", start + 1, start + LINE_LENGTH)
            while cut > 0 and text[cut - 1].isspace():
                cut = text.rfind(" ", start + 1, cut)
            if cut < 0:
                break
            yield text[start:cut]
            start = cut
        yield text[start:end]

    def fragments(self, piece: bytes) -> list[bytes]:
        """Cut a piece between neighbouring bytes that no token joins."""
        cuts = [i for i, (a, b) in enumerate(zip(piece, piece[1:]), 1) if not self.joined[a << 8 | b]]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]

    def _split(self, line: str) -> list[str]:
        if line.isascii() or not _BEYOND_LATIN.search(line):
            return _SPLIT.findall(line)
        # Which newer characters count as letters depends on the library's Unicode version.
        return [bytes(map(self._alphabet.__getitem__, piece)).decode() for piece, _ in self._library_split(line)]

    def _encode_piece(self, piece: str) -> bytes:
        packed = b"".join([self._packed[i] for fragment in self.fragments(piece.encode()) for i in self._merge(fragment)])
        if len(piece) <= PIECE_LENGTH:
            if len(self._pieces) >= REMEMBERED_PIECES:
                self._pieces.clear()
            self._pieces[piece] = packed
        return packed

    def _encode_line(self, line: str) -> bytes:
        if line in self._lines:
            return self._lines[line]
        if len(line) <= LINE_LENGTH and (line.isascii() or not _BEYOND_LATIN.search(line)):
            packed = pack_ids(self._encode_short(line))
        else:
            packed = b"".join([self._pieces.get(piece) or self._encode_piece(piece) for piece in self._split(line)])
        if len(line) <= LINE_LENGTH:
            if len(self._lines) >= REMEMBERED_LINES:
                self._lines.clear()
            self._lines[line] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The packed ids of a text; special tokens written out in it get their own ids."""
        parts = self._special.split(text) if self._special else [text]
        return b"".join(
            [
                pack_ids([self.special[part]]) if i % 2 else b"".join(map(self._encode_line, self.lines(part)))
                for i, part in enumerate(parts)
            ]
        )

    def decode(self, packed: bytes) -> str:
        """The text of packed ids, special tokens included; broken UTF-8 reads as U+FFFD."""
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """One codec per vocabulary file and worker process."""
    return BytePairCodec(path)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into slices of a few MB of text, each with its texts; null reads as empty."""
    _, bounds = text_buffer(batch.column(column))
    for a, b in slices(bounds):
        part = batch.slice(a, b - a)
        yield part, [text or "" for text in part.column(column).to_pylist()]


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text.

    Takes doc_id and text (other columns are ignored) and returns doc_id and
    `ids`, packed, one row for each input row in place. A null or empty text
    has no ids. The vocabulary file must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                ids = pa.array(map(codec(vocabulary).encode, texts), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Turn packed `ids` back into `text`; doc_id and ids are kept, null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = pa.array((codec(vocabulary).decode(ids or b"") for ids in part.column("ids").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
