"""Packing of encoded documents into training sequences of one length.

Each task packs its own documents, a pool of some sequences at a time. Stretches
that fill a sequence alone are cut off first. Karmarkar-Karp differencing deals
the rest of the pool to windows of nearly equal size: it keeps merging the two
partial partitions with the largest imbalance, the fullest window of one with
the emptiest of the other. The number of windows rises until all fit; the pieces of
the emptiest ones then fill what room the others have left.
"""

import heapq
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickledger.llm.byte_pairs import codec, text_slices

POOL_WINDOWS = 32

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to windows so that the windows' sums are nearly equal; returns item numbers."""
    order = count()
    heap = []
    for item, size in enumerate(sizes):
        # A partial partition: windows by falling sum, each with its items.
        partition = [(size, (item,))] + [(0, ())] * (windows - 1)
        heap.append((-size, next(order), partition))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        merged = sorted([(x + y, i + j) for (x, i), (y, j) in zip(a, reversed(b))], key=lambda w: -w[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], next(order), merged))
    return [list(items) for _, items in heap[0][2]] if heap else [[] for _ in range(windows)]


def deal(pieces: list[tuple], windows: int, capacity: int) -> list[list[tuple]]:
    """Deal pieces (key, start, end) that fill `windows` windows exactly.

    The number of windows rises until none exceeds its capacity. The emptiest ones
    are then given up again: only their pieces are cut, to fill the others' room.
    """
    sizes = [end - start for _, start, end in pieces]
    raised = windows
    groups = difference(sizes, raised)
    while max(sum(sizes[i] for i in group) for group in groups) > capacity:
        raised += 1 + raised // 32
        groups = difference(sizes, raised)
    groups.sort(key=lambda group: -sum(sizes[i] for i in group))
    dealt = [[pieces[i] for i in group] for group in groups]
    kept, spare = dealt[:windows], [piece for window in dealt[windows:] for piece in window]
    for window in kept:
        room = capacity - sum(end - start for _, start, end in window)
        while room > 0:
            key, start, end = spare.pop()
            cut = min(end, start + room)
            window.append((key, start, cut))
            room -= cut - start
            if cut < end:
                spare.append((key, cut, end))
    return kept


def powers_of_two(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """Split pieces into sequences whose lengths are falling powers of two."""
    left = sum(end - start for _, start, end in pieces)
    pieces = pieces[::-1]
    while left:
        length = room = 1 << (left.bit_length() - 1)
        sequence = []
        while room:
            key, start, end = pieces.pop()
            cut = min(end, start + room)
            sequence.append((key, start, cut))
            room -= cut - start
            if cut < end:
                pieces.append((key, cut, end))
        left -= length
        yield sequence


def pack(lengths: Iterator[tuple[object, int]], capacity: int) -> Iterator[list[tuple]]:
    """Cut and pack documents (key, length) into sequences, each a list of pieces (key, start, end).

    Every sequence is full but for the last few, whose lengths are powers of
    two, so that no sequence needs padding.
    """
    pool, held, full = [], 0, POOL_WINDOWS * capacity

    for key, length in lengths:
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            yield [(key, start, start + capacity)]
        if whole == length:
            continue
        pool.append((key, whole, length))
        held += length - whole
        if held >= full:
            key, start, end = pool.pop()
            cut = end - (held - full)
            yield from deal([*pool, (key, start, cut)], POOL_WINDOWS, capacity)
            pool, held = ([(key, cut, end)] if cut < end else []), held - full
    if held >= capacity:
        rest = held % capacity
        tail = []
        while rest:
            key, start, end = pool.pop()
            cut = max(start, end - rest)
            tail.append((key, cut, end))
            rest -= end - cut
            if cut > start:
                pool.append((key, start, cut))
        yield from deal(pool, held // capacity, capacity)
        pool = tail
    yield from powers_of_two(pool)


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode every whole text, end it with `end_id` and pack all into sequences.

    Takes doc_id and text (other columns are ignored) and returns one row per
    piece: doc_id, start (ids of the document before it), length, ids (packed),
    doc_tokens (the document's ids with the end), sequence_id and offset in the
    sequence. Each id lies in exactly one piece. A null or empty text is its end
    id alone; rows that repeat an id are packed as documents of their own.
    sequence_id is unique over all tasks and grows within each, like
    monotonically_increasing_id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        held: dict[int, tuple] = {}  # row -> doc_id, ids, tokens not yet given out
        row = count()

        def lengths() -> Iterator[tuple[int, int]]:
            for batch in batches:
                for part, texts in text_slices(batch):
                    for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                        ids = codec(vocabulary).encode(text) + end
                        held[key := next(row)] = [doc_id, ids, len(ids) // 4]
                        yield key, len(ids) // 4

        rows: list[tuple] = []
        size = 0
        sequence_id = TaskContext.get().partitionId() << 33
        for sequence in pack(lengths(), capacity):
            offset = 0
            for key, start, stop in sequence:
                document = held[key]
                doc_id, ids, left = document
                rows.append((doc_id, start, stop - start, ids[4 * start : 4 * stop], len(ids) // 4, sequence_id, offset))
                offset += stop - start
                document[2] = left - (stop - start)
                if not document[2]:
                    del held[key]
            sequence_id += 1
            size += offset
            if size >= 1_000_000:
                yield to_batch(rows)
                rows, size = [], 0
        yield to_batch(rows)

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
