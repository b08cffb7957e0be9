"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vendalake.session import fresh_dir
from vendalake.sources import fs


def _written(edges: DataFrame) -> tuple[DataFrame, str, tuple]:
    """``edges`` from files in the shared work folder, the folder, and their count with an order-free checksum.

    Written and counted in one pass. Small files are read together, so a round on few edges
    needs few tasks, and the driver has few to keep track of.
    """
    spark = edges.sparkSession
    path = fs.claim(fresh_dir(spark, "components"))
    seen = Observation()
    counted = edges.observe(seen, F.count(F.lit(1)).alias("edges"), F.bit_xor(F.xxhash64("u", "v")).alias("checksum"))
    counted.write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path), path, (seen.get["edges"], seen.get["checksum"])


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction step over edges (u, v) with u > v.

    Every node learns the smallest node of its neighbourhood. In a large step
    its larger neighbours are linked to that minimum, in a small step the node
    and its smaller neighbours are.
    """
    def pairs(df: DataFrame, *ends: tuple[str, str]) -> DataFrame:
        return df.select(F.inline(F.array(*[F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in ends])))

    both = pairs(edges, ("u", "v"), ("v", "u")) if large else edges
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    moved = pairs(joined.filter("v > u"), ("v", "m")) if large else pairs(joined, ("v", "m"), ("u", "m"))
    return moved.filter(F.col("u") > F.col("v")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node reachable. Edges with a NULL end and
    self-links are ignored, repeated edges count once. Large and small star
    steps alternate until the edges form stars around each minimum; the number
    of rounds grows with the logarithm of the longest chain. All steps are
    grouped minima and joins, so a hub is combined before the shuffle and its
    join is split by adaptive execution. Each round is written to the shared work
    folder, and the files of the one before are removed.
    """
    current, path, before = _written(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))
        .distinct()
    )
    while before[0]:
        done = path
        current, path, now = _written(_star(_star(current, large=True), large=False))
        fs.remove_owned(current.sparkSession, done)
        if now == before:
            break
        before = now
    roots = current.select(F.col("v").alias("node")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
