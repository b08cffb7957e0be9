"""Near-duplicate vectors by spherical k-means cells."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.operators.components import connected_components

#: Distinct vectors, those with the smallest hash, on which the centroids are fitted.
TRAINING_ROWS = 20_000
#: Vectors that a cell should hold. Beyond so many cells their number grows with the root of the
#: table: vectors without clusters lie near most borders and are copied to most cells.
CELL_ROWS, FULL_CELLS = 2048, 16
#: Vectors on one side of a cosine product. Larger cells are compared part by part.
BLOCK = 8192
#: Allowance for rounding when a vector's distance from a border is measured.
ROUNDING = 1e-6


def unit(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, float) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centroids(rows: np.ndarray, cells: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Spherical k-means: unit means of the vectors that have the largest cosine with them."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres


def cell_count(total: int) -> int:
    cells = max(1, total // CELL_ROWS)
    return cells if cells <= FULL_CELLS else math.isqrt(FULL_CELLS * cells)


def reached(rows: np.ndarray, centres: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each unit vector, and the later cells that can be home to a vector similar to it.

    A vector at home in cell j lies on j's side of the plane between j's centroid and any
    other. One at distance d beyond that plane has a cosine of at most sqrt(1 - d * d) with it.
    """
    near = rows @ centres.T
    home = near.argmax(1)
    square = (centres * centres).sum(1)
    apart = np.sqrt(np.maximum(square[:, None] + square - 2 * centres @ centres.T, 0))
    reach = math.sqrt(max(0.0, 1 - max(similarity, 0.0) ** 2))
    beyond = near[np.arange(len(rows)), home][:, None] - near
    return home, (beyond <= reach * apart[home] + ROUNDING) & (np.arange(len(centres)) > home[:, None])


def spanning(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row linked to each row, directly or through others."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    return root


def near_duplicates(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """Link vectors whose cosine reaches ``similarity`` and group them.

    Equal vectors are joined first. Each of the others is at home in the cell of its nearest
    centroid and a guest in every later cell that can hold a vector similar to it, so no link
    is lost. Cosines are computed in blocks within a cell, in double precision, between those
    at home and all others; each pair meets once. A block returns the number of links of each
    vector and one link into its group, never the pairs.

    Returns ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable) and ``kept``.
    Vectors that are null, empty, zero or not finite, and rows without an id, have no
    links. A repeated row counts as another vector. All vectors have one length.
    """
    valid = F.expr(
        "vec_id IS NOT NULL AND coalesce(size(embedding), 0) > 0"
        " AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false)) AND exists(embedding, x -> x <> 0)"
    )
    read = vectors.select("vec_id", F.expr("transform(embedding, x -> double(x))").alias("embedding"))
    marked = read.withColumn("embedding", F.when(valid, F.col("embedding")))
    distinct = (
        marked.filter("embedding IS NOT NULL").groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    )
    total = distinct.count()
    if total:
        sample = distinct.orderBy(F.xxhash64("embedding"), "first").limit(TRAINING_ROWS).select("embedding").toPandas()
        centres = centroids(unit(sample["embedding"]), cell_count(total))
    else:
        centres = np.zeros((1, 1))

    def placed(batches):
        for batch in batches:
            if len(batch):
                home, later = reached(unit(batch["embedding"]), centres, similarity)
                yield batch.assign(home=home.astype(np.int32), later=[np.flatnonzero(x).astype(np.int32) for x in later])

    schema = "embedding array<double>, first long, copies long, home int, later array<int>"
    cells = distinct.mapInPandas(placed, schema).select(
        "embedding", "first", "copies", "home", F.explode(F.concat(F.array("home"), "later")).alias("cell")
    ).withColumn("guest", F.col("cell") != F.col("home"))
    # One row per cell, and their number is bounded. Parts of guests are numbered after those at home.
    parts = cells.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("guest")) / BLOCK).cast("int").alias("homes"),
        F.ceil(F.count_if("guest") / BLOCK).cast("int").alias("guests"),
    )
    mark = F.xxhash64("first")
    sides = (
        cells.join(F.broadcast(parts), "cell").filter("homes > 0")
        .withColumn("part", F.when(F.col("guest"), F.col("homes") + F.pmod(mark, "guests")).otherwise(F.pmod(mark, "homes")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("homes") + F.when(F.col("guest"), 0).otherwise(F.col("guests")) - 1)))
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    )

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        group = group.sort_values("first", ignore_index=True)
        rows = unit(group["embedding"])
        part, links = group["part"].to_numpy(), np.zeros(len(group), np.int64)
        copies, ends = group["copies"].to_numpy(), []
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        for at in range(0, len(left), 512):
            a, b = np.nonzero(rows[left[at:at + 512]] @ rows[right].T >= similarity)
            a, b = left[at:at + 512][a], right[b]
            keep = a < b if low == high else np.ones(len(a), bool)
            a, b = a[keep], b[keep]
            for part_at in range(0, len(a), 1 << 18):
                x, y = a[part_at:part_at + (1 << 18)], b[part_at:part_at + (1 << 18)]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                root = spanning(len(group), x, y)
                ends.append(np.stack([np.arange(len(group)), root])[:, root != np.arange(len(group))])
        root = spanning(len(group), *np.concatenate(ends, axis=1)) if ends else np.arange(len(group))
        first = group["first"].to_numpy()
        out = pd.DataFrame({"first": first, "links": links, "head": first[root]})
        return out[(out["links"] > 0) | (out["head"] != out["first"])]

    found = sides.select("embedding", "first", "copies", "part", "cell", "low", "high").groupBy("cell", "low", "high").applyInPandas(
        compared, "first long, links long, head long"
    ).checkpoint()
    groups = connected_components(found, "first", "head").withColumnRenamed("node", "first")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "first", "left").join(groups, "first", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    return marked.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
