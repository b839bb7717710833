"""Groups of documents whose word shingles are almost the same.

Two documents are linked if their sets of 5-word shingles have a Jaccard
similarity of at least a given percentage; a group is all that links connect. Equal sets are
one candidate, so copies cost nothing beyond the first steps. One pass over a
text gives its whole minhash signature (one permutation, cut into bins; empty
bins borrow from full ones). Sets that agree in a band of the signature meet in
a bucket.

Inside a bucket, and later inside a group, sets are compared as stars: one centre
with all sets not reached yet, then each set so reached as the next centre. This
finds everything that links connect without listing pairs. Signatures first
gather likely groups, loosely enough to lose no link; the full sets then decide.

Crowded buckets and groups are cut into blocks. Each block also holds the crowd's
few centres, so what links connect to the same centre in any block is one group
already. Only the rest, which is small where a crowd consists of near copies, is
then compared with every block: the work grows with the crowd, not its square.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickledger.llm.components import connected_components
from tickledger.llm.id_filter import split_by_ids
from tickledger.llm.word_hashes import range_hashes, mix, words
from tickledger.session import ensure_checkpoint_dir

SHINGLE = 5
BINS = 140

# How often a pair at the least similarity may agree in no band of its signatures.
MISSED = 1e-7

# Compared at once: signatures of a bucket, and shingles of a group.
BLOCK_SIGNATURES = 2_000
BLOCK_SHINGLES = 400_000
BUNDLE_SIGNATURES = 50_000
BUNDLE_SHINGLES = 800_000

CENTRES = 4  # sets that all blocks of a crowd hold

# What a comparison returns: links (a, b), and for members `a` of a crowd the centres they are connected to, as bits.
FOUND = "a long, b long, crowd long, centres long"


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each slice of texts: first row, sorted hashes, and each row's bounds in them.

    A text of fewer than five words has one shingle of all its words.
    """
    for part in words(column, lower=True):
        at, codes = part.runs(SHINGLE)
        row = np.searchsorted(part.bounds, at, side="right") - 1
        counts = np.diff(part.bounds)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
        row = np.concatenate((row, short))
        codes = np.concatenate((codes, range_hashes(part.hashes, part.bounds[short], part.bounds[short + 1])))
        order = np.lexsort((codes, row))
        row, codes = row[order], codes[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (codes[1:] != codes[:-1])
        row, codes = row[new], codes[new]
        yield part.first, codes, np.searchsorted(row, np.arange(part.documents + 1))


def signatures(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least hash in each bin of each set, rows x BINS; empty bins borrow from a bin drawn for them."""
    rows = len(bounds) - 1
    row = np.repeat(np.arange(rows), np.diff(bounds))
    bins = ((codes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    place = row * BINS + bins
    first = np.flatnonzero(np.diff(place, prepend=-1))  # hashes are sorted, so bins are and the least comes first
    found = np.zeros(rows * BINS, dtype=np.uint64)
    full = np.zeros(rows * BINS, dtype=bool)
    found[place[first]], full[place[first]] = codes[first], True
    empty = np.flatnonzero(~full & np.repeat(np.diff(bounds) > 0, BINS))
    attempt = 0
    while len(empty):
        attempt += 1
        drawn = mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)
        source = empty - empty % BINS + drawn[empty % BINS].astype(np.int64)
        usable = full[source]
        found[empty[usable]] = found[source[usable]]
        empty = empty[~usable]
    return mix(found).reshape(rows, BINS)


def band_width(min_percent: int) -> int:
    """Bins in a band: as many as still bring pairs at the least similarity together, as wide bands meet less by chance.

    For 85 percent these are 28 bands of 5 bins, for 80 percent 35 bands of 4.
    """
    widths = [width for width in range(BINS, 0, -1) if BINS % width == 0]
    return next((width for width in widths if (1 - (min_percent / 100) ** width) ** (BINS // width) <= MISSED), 1)


def describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint, hashes of bands of `width` bins and a byte of each bin for every document's shingle set."""
    n_bands = BINS // width
    for batch in batches:
        for first, codes, bounds in shingle_sets(batch.column("text")):
            rows, sizes = len(bounds) - 1, np.diff(bounds)
            prints = []
            for salt in (1, 2):
                sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(codes + np.uint64(salt)))))
                prints.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
            signature = signatures(codes, bounds)
            band = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), (rows, n_bands))
            for i in range(width):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + signature[:, i::width])
            bands = pa.ListArray.from_arrays(np.arange(0, rows * n_bands + 1, n_bands, dtype=np.int32), band.view(np.int64).ravel())
            sketch = (signature & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, rows),
                    pa.array(sizes, pa.int64()),
                    *map(pa.array, prints),
                    bands,
                    pa.array([x.tobytes() for x in sketch], pa.binary()),
                ],
                ["doc_id", "n_shingles", "print1", "print2", "bands", "sketch"],
            )


def stars(cells: np.ndarray, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges that connect, in each cell, all rows that links connect, and for each row one that stands for all of these.

    `linked` says for pairs of rows whether they are linked. In each round every
    cell has one centre, compared with all of its rows not reached so far.
    """
    waiting = np.argsort(cells, kind="stable")
    reached = np.empty(0, dtype=np.int64)
    edges = [(reached, reached)]
    root = np.arange(len(cells))
    while len(waiting):
        active, first = np.unique(cells[waiting], return_index=True)
        reached = reached[np.isin(cells[reached], active)]
        of_reached, next_ = np.unique(cells[reached], return_index=True)
        centre = waiting[first]  # a row that nothing has reached, unless the cell has one to go on from
        centre[np.searchsorted(active, of_reached)] = reached[next_]
        reached = np.delete(reached, next_)
        fresh = first[~np.isin(active, of_reached)]
        waiting = np.delete(waiting, fresh)
        a = centre[np.searchsorted(active, cells[waiting])]
        hit = linked(a, waiting) if len(waiting) else np.zeros(0, dtype=bool)
        edges.append((a[hit], waiting[hit]))
        root[waiting[hit]] = root[a[hit]]
        reached, waiting = np.concatenate((reached, waiting[hit])), waiting[~hit]
    return *(np.concatenate(side) for side in zip(*edges)), root


def found(bundle: pa.Table, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
    """The stars of a bundle of cells, and the centres that each member of a crowd is connected to in its cell."""
    ids = bundle["id"].to_numpy()
    a, b, root = stars(bundle["cell"].to_numpy(), linked)
    links = pa.table({"a": ids[a], "b": ids[b], "crowd": pa.nulls(len(a), pa.int64()), "centres": pa.nulls(len(a), pa.int64())})
    centres = np.zeros(len(ids), dtype=np.int64)
    np.bitwise_or.at(centres, root, bundle["centres"].to_numpy())
    members = pa.table({"a": ids, "b": pa.nulls(len(ids), pa.int64()), "crowd": bundle["crowd"], "centres": centres[root]})
    return pa.concat_tables([links, members.filter(pc.is_valid(members["crowd"]))])


def likely_links(bundle: pa.Table, min_percent: int) -> pa.Table:
    """Stars of sets whose signatures agree in so many bins that the sets may be linked."""
    sizes = bundle["n_shingles"].to_numpy()
    sketch = np.frombuffer(b"".join(bundle["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, BINS)
    least = min_percent / 100
    # Five standard deviations below the least similarity; small sets fill few bins.
    needed = least - 5 * np.sqrt(least * (1 - least) / np.minimum(sizes, BINS))

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = np.concatenate([(sketch[a[i : i + 50_000]] == sketch[b[i : i + 50_000]]).mean(axis=1) for i in range(0, len(a), 50_000)])
        return same >= np.minimum(needed[a], needed[b])

    return found(bundle, linked)


def confirmed_links(bundle: pa.Table, min_percent: int) -> pa.Table:
    """Stars of sets that are linked by their full shingle sets."""
    cells, sizes = bundle["cell"].to_numpy(), bundle["n_shingles"].to_numpy()
    ends = np.cumsum(sizes)
    codes = np.frombuffer(b"".join(bundle["shingles"].to_pylist()), dtype=np.uint64)
    # A shingle's number differs from cell to cell, so that one mark serves all cells' centres.
    distinct, numbers = np.unique(codes ^ mix(np.repeat(cells, sizes).view(np.uint64)), return_inverse=True)
    marked = np.zeros(len(distinct), dtype=bool)

    def members(rows: np.ndarray) -> np.ndarray:
        counts = sizes[rows]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return numbers[np.repeat(ends[rows] - counts, counts) + within]

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        centres = members(np.unique(a))
        marked[centres] = True
        shared = np.add.reduceat(marked[members(b)].astype(np.int64), np.cumsum(sizes[b]) - sizes[b])
        marked[centres] = False
        return 100 * shared >= min_percent * (sizes[a] + sizes[b] - shared)

    return found(bundle, linked)


def in_blocks(members: DataFrame, block: int) -> DataFrame:
    """Deal members to cells that are small enough to compare: their gathering, or a block of it if it is a crowd.

    A crowd is a gathering whose weights add up to more than `block`. Its centres
    are in all of its cells.
    """
    totals = members.groupBy("gathering").agg(F.count("*").alias("held"), F.sum("weight").alias("total")).where("held > 1")
    blocks = F.ceil(F.col("total") / block).cast("int")
    dealt = members.join(totals.select("gathering", blocks.alias("blocks")), "gathering").checkpoint()
    draws = [F.xxhash64("id", F.lit(i)) for i in range(CENTRES)]
    least = dealt.where("blocks > 1").groupBy("gathering").agg(*(F.min(draw).alias(f"least{i}") for i, draw in enumerate(draws))).checkpoint()
    centres = sum((F.when(draw == F.col(f"least{i}"), 1 << i).otherwise(0) for i, draw in enumerate(draws)), F.lit(0))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    dealt = dealt.join(least, "gathering", "left").withColumn("centres", centres.cast("long"))
    places = F.when(F.col("centres") > 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    return dealt.withColumn("place", F.explode(places)).select(
        "id", "weight", F.xxhash64("gathering", "place").alias("cell"), F.when(F.col("blocks") > 1, F.col("gathering")).alias("crowd"), "centres"
    )


def unconnected(reached: DataFrame) -> DataFrame:
    """The members of each crowd (crowd, id) that are not connected to the centre that connects most of it."""
    members = reached.groupBy("crowd", F.col("a").alias("id")).agg(F.bit_or("centres").alias("centres")).checkpoint()
    counts = [F.sum(F.col("centres").bitwiseAND(1 << i)) / (1 << i) for i in range(CENTRES)]
    totals = members.groupBy("crowd").agg(F.array(*counts).alias("counts"))
    most = totals.select("crowd", F.array_position("counts", F.array_max("counts")).alias("most")).checkpoint()
    return members.join(most, "crowd").where("getbit(centres, int(most - 1)) = 0").select("crowd", "id")


def rest_with_blocks(members: DataFrame, rest: DataFrame, block: int) -> DataFrame:
    """Deal crowds to cells in which every member of `rest` meets every member of its crowd."""
    marked = members.withColumnRenamed("gathering", "crowd").join(rest.withColumn("left", F.lit(True)), ["crowd", "id"], "left")
    totals = marked.groupBy("crowd").agg(F.sum("weight").alias("total"), F.sum(F.when(F.col("left"), F.col("weight"))).alias("total_left"))
    totals = totals.where("total_left > 0").select(
        "crowd", F.ceil(F.col("total") / block).cast("int").alias("blocks"), F.ceil(F.col("total_left") / block).cast("int").alias("parts")
    )
    own, part = (F.pmod(F.xxhash64("id"), name).cast("int") for name in ("blocks", "parts"))
    with_rest = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.xxhash64("crowd", i, own))
    with_all = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.xxhash64("crowd", part, i))
    cells = F.when(F.col("left"), F.array_union(with_rest, with_all)).otherwise(with_rest)
    return marked.join(totals, "crowd").select(
        "id", "weight", F.explode(cells).alias("cell"), F.lit(None).cast("long").alias("crowd"), F.lit(0).cast("long").alias("centres")
    )


def links_within(
    members: DataFrame, block: int, bundle: int, details: Callable[[DataFrame], DataFrame], compare: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Links (a, b) that connect all members of a gathering that links connect.

    `members` has gathering, id and weight. `details` adds to cells what `compare`
    needs of each id. A task compares cells of about the weight `bundle` at once.
    """

    def compared(cells: DataFrame) -> DataFrame:
        cells = cells.checkpoint()
        bundles = 1 + int(cells.agg(F.sum("weight")).first()[0] or 0) // bundle
        dealt = cells.drop("weight").withColumn("bundle", F.pmod("cell", F.lit(bundles)))
        return details(dealt).groupBy("bundle").applyInArrow(compare, FOUND).checkpoint()

    first = compared(in_blocks(members, block))
    links = first.where("b IS NOT NULL").select("a", "b")
    rest = unconnected(first.where("crowd IS NOT NULL")).checkpoint()
    if rest.isEmpty():
        return links
    crowds = members.join(rest.select(F.col("crowd").alias("gathering")).distinct(), "gathering", "left_semi")
    return links.union(compared(rest_with_blocks(crowds, rest, block)).select("a", "b"))


def near_duplicates(documents: DataFrame, min_percent: int = 85) -> DataFrame:
    """Find every document's group of near duplicates, linked at a similarity of `min_percent` or more.

    Takes doc_id and text (other columns are ignored; A-Z reads as a-z) and
    returns, for each row, doc_id, n_shingles, component_id (the smallest doc_id
    of the group, the document's own if it has no other) and kept, true for that
    document alone. Texts without words have no shingles and no links. Rows that
    repeat an id are the same document: they get one component. Rows with a null
    doc_id are kept, without a component.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    schema = "doc_id long, n_shingles long, print1 long, print2 long, bands array<long>, sketch binary"
    width = band_width(min_percent)
    described = documents.select("doc_id", "text").mapInArrow(lambda batches: describe(batches, width), schema).checkpoint()

    prints = ["print1", "print2", "n_shingles"]
    first = F.min(F.struct("doc_id", "bands", "sketch")).alias("first")
    sets = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*prints).agg(first)
    sets = sets.select(*prints, F.col("first.doc_id").alias("id"), "first.bands", "first.sketch").checkpoint()

    in_buckets = sets.select("id", F.explode("bands").alias("gathering"), F.lit(1).alias("weight"))
    sketches = sets.select("id", "n_shingles", "sketch")
    likely = links_within(
        in_buckets, BLOCK_SIGNATURES, BUNDLE_SIGNATURES, lambda cells: cells.join(sketches, "id"), lambda bundle: likely_links(bundle, min_percent)
    )
    groups = connected_components(likely).withColumnRenamed("node", "id").withColumnRenamed("component", "gathering")
    in_groups = groups.join(sets.select("id", F.col("n_shingles").alias("weight")), "id")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, codes, bounds in shingle_sets(batch.column("text")):
                part = batch.slice(first, len(bounds) - 1)
                held = pa.array([codes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(bounds), pa.int64()), held, part.column("places")], ["id", "n_shingles", "shingles", "places"]
                )

    def with_sets(cells: DataFrame) -> DataFrame:
        columns = [name for name in cells.columns if name != "id"]
        places = cells.groupBy("id").agg(F.collect_list(F.struct(*columns)).alias("places")).checkpoint()
        texts, _ = split_by_ids(documents.select(F.col("doc_id").alias("id"), "text"), places, "id")
        schema = StructType.fromDDL("id long, n_shingles long, shingles binary").add(places.schema["places"])
        return texts.join(places, "id").mapInArrow(full_sets, schema).select("id", "n_shingles", "shingles", F.inline("places"))

    links = links_within(in_groups, BLOCK_SHINGLES, BUNDLE_SHINGLES, with_sets, lambda bundle: confirmed_links(bundle, min_percent))
    components = connected_components(links)

    named = sets.join(components, F.col("id") == F.col("node"), "left").select(
        *prints, F.coalesce("component", "id").alias("component_id")
    )
    return described.join(named, prints, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
