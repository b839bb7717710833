"""Connected components of a graph held as a table of edges."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickledger.session import ensure_checkpoint_dir, run_dir


def _least_neighbours(links: DataFrame) -> DataFrame:
    """Each node's least neighbour, or the node itself if that is less.

    Stored, so that a join with it reads both sides as they were shuffled: then
    Spark can split a node with very many links over several tasks.
    """
    return links.groupBy("node").agg(F.least("node", F.min("other")).alias("least")).checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """Name every node of `edges` (a, b: long) by the least node that it is connected to.

    Returns node and component, one row per node that has an edge to another.
    In turns, each node's larger neighbours and then its smaller ones are linked
    to its least neighbour, until nothing changes and every component is a star.
    The number of edges never grows, and a node with many of them is summed up
    before it is shuffled.

    Each turn's edges are stored as files, whose size Spark knows. A checkpoint
    keeps the size estimated from the plan, and a join multiplies estimates: over
    the turns their digits would multiply too, and fill the driver's memory.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    folder, turns = run_dir(spark, "components"), count()

    def settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{next(turns)}"
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(path)
        edges = spark.read.schema("a long, b long").parquet(path)
        return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges, state = settled(edges)
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        larger = both.join(_least_neighbours(both), "node").where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        down = larger.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        least = _least_neighbours(down)
        smaller = down.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        edges, new = settled(smaller.union(least.select("node", "least")))
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = new
