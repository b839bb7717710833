"""Removal of passages that an earlier document, or the same one, already holds.

A window of 20 words counts as a repeat if the same words start earlier in the
collection. To bring equal windows together without shuffling each of them, the
consecutive windows that share a minimiser (the rarest-looking three words in
them) travel as one packed stretch of text to the minimiser's bucket. There,
sorting finds the first of all equal windows.

Each task first compares the documents that it reads with one another and sends
only the first of equal windows, so that a passage or document that is copied
everywhere reaches its bucket once for some megabytes of text, not once a copy.

Words that many documents hold, such as a name in a footer, can be the minimiser
of millions of different windows. The windows of such a crowded minimiser travel
one by one, as hashes, to buckets that follow from the whole window and from a
number drawn for where it was read: even a passage that is found everywhere
spreads over many buckets. What is first there is then compared once more.
"""

import math
import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickledger.llm.id_filter import split_by_ids
from tickledger.llm.word_hashes import Words, mix, slices, words
from tickledger.session import ensure_checkpoint_dir

WINDOW = 20
SEED_WORDS = 3
BUCKET_BYTES = 8_000_000
COMPARED_BYTES = 2_000_000
COUNTED_BYTES = 16_000_000
CROWD = 500_000  # windows that one minimiser may bring to a bucket
SLOTS = 1 << 24  # crowded minimisers are told by their last bits, so that their list has a fixed size

# Stretches of windows: document (id and text hash), first window, number of windows, bytes of text.
SPANS = {"doc_id": np.int64, "text_key": np.int64, "start": np.int32, "count": np.int32, "bytes": np.int32}
# What a row for a bucket holds: windows as text, windows as hashes, or repeats that are already known.
TEXT, HASHED, KNOWN = range(3)
SENT = "bucket long, kind long, spans long, size long, packed binary"
# What comes out: stretches of repeats and, with their hash, windows that may still be repeats of others.
COMPARED = "doc_id long, text_key long, start long, count long, code long"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
CODEC = pa.Codec("zstd", compression_level=3)


def minimisers(slice_: Words) -> np.ndarray:
    """For each word, the minimiser of the window that starts there.

    Of a window's word triples, the one with the longest first word is taken,
    then the one with the highest hash: long words are rare ones, which keeps
    the buckets even.
    """
    at, codes = slice_.runs(SEED_WORDS)
    best = np.zeros(len(slice_.hashes) + WINDOW, dtype=np.uint64)
    long = np.minimum(slice_.ends[at] - slice_.starts[at], 255).astype(np.uint64)
    best[at] = (long << np.uint64(56)) | (codes >> np.uint64(8))
    reach, triples = 1, WINDOW - SEED_WORDS + 1
    while 2 * reach <= triples:
        best[:-reach] = np.maximum(best[:-reach], best[reach:])
        reach *= 2
    rest = triples - reach
    best[: len(best) - rest] = np.maximum(best[: len(best) - rest], best[rest:])
    return best


def later(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at an earlier place. Places must not fall."""
    _, first, group = np.unique(codes, return_index=True, return_inverse=True)
    return places > places[first[group]]


def stretches(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each stretch in which no key changes."""
    n = len(keys[0])
    new = np.ones(n, dtype=bool)
    if n:
        new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, n))


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, dict[str, np.ndarray]]]:
    """The windows of each slice of texts, and whether an earlier one of the slice is equal."""
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch.column("doc_id")))
        ids, keys = (batch.column(name).to_numpy() for name in ("doc_id", "text_key"))
        for part in words(batch.column("text"), limit=COMPARED_BYTES):
            at, codes = part.runs(WINDOW)
            if not len(at):
                continue
            row = np.searchsorted(part.bounds, at, side="right") - 1
            start = at - part.bounds[row]
            doc_id, text_key = ids[part.first + row], keys[part.first + row]
            rank = np.cumsum(np.diff(doc_id, prepend=doc_id[:1]) != 0)
            place = rank * (1 << 32) + start
            if not (np.diff(place) >= 0).all():  # an id stands for several texts
                order = np.argsort(place, kind="stable")
                repeat = np.empty(len(at), dtype=bool)
                repeat[order] = later(codes[order], place[order])
            else:
                repeat = later(codes, place)
            yield part, {"at": at, "codes": codes, "row": row, "start": start, "doc_id": doc_id, "text_key": text_key, "repeat": repeat}


def count_windows(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    """How many windows the minimisers have that have `share` windows or more for each byte of the text counted at once."""

    def counted() -> pa.RecordBatch:
        minimiser, n = np.unique(np.concatenate(seeds), return_counts=True)
        often = n >= share * size
        return pa.RecordBatch.from_arrays([pa.array(minimiser[often].view(np.int64)), pa.array(n[often])], ["minimiser", "windows"])

    seeds, size = [], 0
    for part, windows in compared(batches):
        seeds.append(minimisers(part)[windows["at"][~windows["repeat"]]])
        size += len(part.text)
        if size >= COUNTED_BYTES:
            yield counted()
            seeds, size = [], 0
    if seeds:
        yield counted()


def crowded_slots(held: DataFrame, size: int) -> np.ndarray:
    """The slots of all minimisers of CROWD windows or more, as bits; `size` is the bytes of text.

    What the tasks leave out as rare adds up to less than half a crowd for any
    minimiser, so half a crowd is enough here. Windows that are taken for crowded
    as they share a slot only travel another way.
    """
    counts = held.mapInArrow(lambda batches: count_windows(batches, CROWD / 2 / size), "minimiser long, windows long")
    crowded = counts.groupBy("minimiser").agg(F.sum("windows").alias("windows")).where(F.col("windows") >= CROWD / 2)
    slots = crowded.select(F.col("minimiser").bitwiseAND(SLOTS - 1).alias("slot"))
    bits = slots.groupBy(F.expr("slot div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    found = np.zeros(SLOTS // 64, dtype=np.int64)
    for row in bits.collect():  # at most SLOTS / 64 rows
        found[row.at] = row.bits
    return found.view(np.uint64)


def in_slots(minimiser: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which minimisers have their slot's bit set."""
    slot = minimiser & np.uint64(SLOTS - 1)
    return (slots[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def send(batches: Iterator[pa.RecordBatch], buckets: int, crowded: np.ndarray, spread: int) -> Iterator[pa.RecordBatch]:
    """Rows for each bucket: stretches of windows to compare there, and repeats that are already known.

    `spread` is the number of buckets that equal windows of a crowded minimiser may go to.
    """
    for part, windows in compared(batches):
        at, codes, row, start, doc_id, text_key, repeat = windows.values()
        seed = minimisers(part)[at]
        kind = np.where(repeat, KNOWN, np.where(in_slots(seed, crowded), HASHED, TEXT))
        seed = np.where(kind == HASHED, codes + mix(doc_id[:1].view(np.uint64)) % np.uint64(spread), seed)
        # Neighbours with equal hashes are repeats, so a hashed window is a stretch of its own.
        first, count = stretches(row, np.where(repeat, 0, seed), kind, start - np.arange(len(start)))
        begins, ends = part.starts[at[first]], part.ends[at[first] + count + WINDOW - 2]
        kind = kind[first]
        values = [doc_id[first], text_key[first], start[first], count, np.where(kind == TEXT, ends - begins, 0)]
        bucket = (mix(seed[first]) % np.uint64(buckets)).astype(np.int64)
        bucket[kind == KNOWN] = bucket[0]  # what is known needs no particular bucket
        text = memoryview(part.text)
        order = np.lexsort((bucket, kind))
        rows = []
        for a, n in zip(*stretches(kind[order], bucket[order])):
            here = order[a : a + n]
            packed = [value[here].astype(type_).tobytes() for value, type_ in zip(values, SPANS.values())]
            if kind[here[0]] == TEXT:
                packed += [text[b:e] for b, e in zip(begins[here].tolist(), ends[here].tolist())]
            elif kind[here[0]] == HASHED:
                packed.append(codes[first[here]].tobytes())
            packed = b"".join(packed)
            rows.append((bucket[here[0]], kind[here[0]], n, len(packed), CODEC.compress(packed, asbytes=True)))
        names, types = ["bucket", "kind", "spans", "size", "packed"], [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def unpack(rows: pa.Table) -> tuple[dict[str, np.ndarray], bytes]:
    """The stretches of windows in some rows and, one after another, their texts or hashes."""
    columns, texts = {name: [] for name in SPANS}, []
    for n, size, packed in zip(*(rows[name].to_pylist() for name in ("spans", "size", "packed"))):
        data, at = CODEC.decompress(packed, size, asbytes=True), 0
        for name, kind in SPANS.items():
            columns[name].append(np.frombuffer(data, dtype=kind, count=n, offset=at))
            at += n * np.dtype(kind).itemsize
        texts.append(data[at:])
    return {name: np.concatenate(parts).astype(np.int64) if parts else np.empty(0, dtype=np.int64) for name, parts in columns.items()}, b"".join(texts)


def hash_windows(rows: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The stretches in rows of texts, the hash of every window in them, and the stretch that it is in.

    Some rows are unpacked at a time, as the texts are the largest part of a bucket.
    """
    parts, codes, span, before = [], [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)], 0
    for first, end in slices(np.cumsum([0, *rows["size"].to_pylist()]), COMPARED_BYTES, max(1, len(rows))):
        spans, text = unpack(rows.slice(first, end - first))
        offsets = np.concatenate(([0], np.cumsum(spans["bytes"])))
        column = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(text)])
        for part in words(column, limit=COMPARED_BYTES, rows=len(offsets)):
            at, code = part.runs(WINDOW)
            codes.append(code)
            span.append(before + part.first + np.searchsorted(part.bounds, at, side="right") - 1)
        parts.append(spans)
        before += len(offsets) - 1
    none = np.empty(0, dtype=np.int64)
    return {name: np.concatenate([none, *(spans[name] for spans in parts)]) for name in SPANS}, np.concatenate(codes), np.concatenate(span)


def shared(codes: np.ndarray) -> np.ndarray:
    """Which codes come more than once."""
    ordered = np.sort(codes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return np.zeros(len(codes), dtype=bool)
    return again[np.minimum(np.searchsorted(again, codes), len(again) - 1)] == codes


def compare(bucket: pa.Table) -> pa.Table:
    """The repeats of one bucket, as stretches of windows, and the hashed windows that are none here."""
    texts, hashed, known = (bucket.filter(pc.equal(bucket["kind"], kind)) for kind in (TEXT, HASHED, KNOWN))
    (hashed, hashes), (known, _) = unpack(hashed), unpack(known)
    found, codes_left = [known], np.empty(0, dtype=np.int64)
    if len(texts) or hashes:
        spans, codes, span = hash_windows(texts)
        codes = np.concatenate((codes, np.frombuffer(hashes, dtype=np.uint64)))
        # Most windows are like no other, and need no place in the order.
        some = np.flatnonzero(shared(codes)[: len(span)])
        start = spans["start"][span[some]] + some - np.searchsorted(span, span[some])
        codes, span = np.concatenate((codes[some], codes[len(span) :])), span[some]
        start = np.concatenate((start, hashed["start"]))
        doc_id, text_key = (np.concatenate((spans[name][span], hashed[name])) for name in ("doc_id", "text_key"))
        order = np.lexsort((text_key, start, doc_id))
        codes, start, doc_id, text_key, by_hash = codes[order], start[order], doc_id[order], text_key[order], order >= len(span)
        places = np.cumsum(np.concatenate(([0], (np.diff(doc_id) != 0) | (np.diff(start) != 0))))[: len(codes)]
        repeat = later(codes, places)
        left = by_hash & ~repeat
        codes_left = codes[left].view(np.int64)
        unsure = {"doc_id": doc_id[left], "text_key": text_key[left], "start": start[left], "count": np.ones(len(codes_left), dtype=np.int64)}
        start, doc_id, text_key = start[repeat], doc_id[repeat], text_key[repeat]
        first, count = stretches(doc_id, text_key, start - np.arange(len(start)))
        found.append({"doc_id": doc_id[first], "text_key": text_key[first], "start": start[first], "count": count})
        found.append(unsure)
    columns = {name: np.concatenate([part[name] for part in found]) for name in ("doc_id", "text_key", "start", "count")}
    sure = len(columns["doc_id"]) - len(codes_left)
    return pa.table(columns | {"code": pa.concat_arrays([pa.nulls(sure, pa.int64()), pa.array(codes_left)])})


def settle(compared_: DataFrame) -> DataFrame:
    """All repeats, given what the buckets found: of the windows left with equal hashes, the first stays."""
    compared_ = compared_.checkpoint()
    unsure = compared_.where("code IS NOT NULL")
    first = unsure.groupBy("code").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    again = unsure.join(first, "code").where("struct(doc_id, start) > first")
    return compared_.where("code IS NULL").union(again.select(compared_.columns))


def without(text: str, kept: bytearray) -> str:
    """The text without the words that aren't kept and the white space after each of them; the rest stays as it is."""
    data = text.encode()
    starts = [match.start() for match in _WORD.finditer(data)]
    parts, at = [], 0
    for first, count in zip(*map(np.ndarray.tolist, stretches(np.frombuffer(kept, dtype=np.uint8)))):
        if not kept[first]:
            parts.append(data[at : starts[first]])
            at = starts[first + count] if first + count < len(starts) else len(data)
    return b"".join([*parts, data[at:]]).decode()


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the repeats from each text."""
    for batch in batches:
        n_words, n_removed, texts, rests = [], [], [], []
        carried = "carried" in batch.schema.names
        for text, repeats in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist()):
            found = (text or "").encode().split()  # at space and the control characters 9-13
            kept = bytearray(b"\x01" * len(found))
            for span in repeats or ():
                end = span["start"] + span["count"] + WINDOW - 1
                kept[span["start"] : end] = bytes(end - span["start"])
            n_words.append(len(found))
            n_removed.append(kept.count(0))
            texts.append(b" ".join(compress(found, kept)).decode())
            if carried:
                rests.append(without(text, kept) if n_removed[-1] else text)
        columns = {"doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64())}
        columns |= {"n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(texts, pa.string())}
        if carried:
            columns |= {"rest": pa.array(rests, pa.string()), "carried": batch.column("carried")}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def remove_repeats(documents: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Remove every word that a repeated window of 20 words covers.

    Takes doc_id and text (other columns are ignored) and returns, for each
    row, doc_id, n_words, n_removed and text: the words left, joined by single
    spaces. Of equal windows, that of the smallest doc_id, then the one that
    starts first, stays. Windows are judged on the texts as they come in. A
    null or empty text has no words. Rows with a null doc_id are no part of the
    comparison and keep all words. Rows that repeat both id and text are one
    document and get the same result; where an id stands for several texts,
    windows that start at the same word are both kept. If `carry` names columns,
    they come back in a struct `carried`, beside `rest`: the text as it was, line
    breaks included, but for the words removed and the white space after them.
    """
    carried = [F.struct(F.lit(True).alias("_"), *carry).alias("carried")] if carry is not None else []
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"), *carried)
    held = rows.select("doc_id", "text", "text_key").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, size // BUCKET_BYTES)
    crowded = crowded_slots(held, size) if buckets > 1 else np.zeros(SLOTS // 64, dtype=np.uint64)
    spread = math.ceil(math.sqrt(1 + size / COMPARED_BYTES))
    found = held.mapInArrow(lambda batches: send(batches, buckets, crowded, spread), SENT).groupBy("bucket").applyInArrow(compare, COMPARED)
    ensure_checkpoint_dir(documents.sparkSession)
    if crowded.any():
        found = settle(found)
    repeats = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "count")).alias("repeats")).checkpoint()
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, text string")
    if carried:
        schema = schema.add("rest", "string").add(rows.schema["carried"])
    unsure, whole = split_by_ids(rows, repeats)
    marked = unsure.join(repeats, ["doc_id", "text_key"], "left").unionByName(whole.withColumn("repeats", F.lit(None)))
    return marked.drop("text_key").mapInArrow(cut, schema)
