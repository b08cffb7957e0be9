"""SimHash fingerprints and near-duplicate groups within a Hamming ball."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendalake.operators.components import connected_components
from vendalake.llm.corpus import without

SEED = 42
#: Shingles hashed at once, so that a very long text needs no more memory than this many hashes.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased, words are split at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        runs = zip(*(words[at + i:min(at + BLOCK, total) + i] for i in range(size)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` of every row, the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in text], np.uint64).view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fp"))


def ball(radius: int) -> list[int]:
    """Bit masks of every change of at most ``radius`` of 64 bits, as signed longs."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` differing bits.

    Every distinct fingerprint emits all variants within half the distance; two
    fingerprints within the distance meet in at least one variant. A variant
    is met by at most as many fingerprints as a half ball has members, and each is
    linked to the first of them once the bits have been compared.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable through links. A null text counts as empty. Rows
    that share an id are one document: all their links count for it. Rows without
    an id get the component of their fingerprint (NULL if no row with an id has it).
    """
    if distance < 0 or distance % 2:
        raise ValueError("distance must be even: both sides emit half of it")
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first")).filter("first IS NOT NULL")
    variants = distinct.select(
        "fp", "first", F.explode(F.array(*[F.lit(m).cast("long") for m in ball(distance // 2)])).alias("mask")
    ).select("fp", "first", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
    met = variants.select("fp", "first", F.min(F.struct("first", "fp")).over(Window.partitionBy("variant")).alias("head"))
    links = met.filter(
        (F.col("head.first") < F.col("first"))
        & (F.bit_count(F.col("fp").bitwiseXOR(F.col("head.fp"))) <= distance)
    ).select("first", F.col("head.first").alias("head"))
    same_id = marked.join(distinct, "fp").filter(F.col("doc_id") > F.col("first")).select("doc_id", "first")
    repeated = marked.groupBy("doc_id").agg(F.min("fp").alias("a"), F.max("fp").alias("b")).filter("a < b")
    links = links.union(same_id.join(repeated, "doc_id", "left_semi"))
    labels = connected_components(links, "first", "head").withColumnRenamed("node", "first")
    groups = distinct.join(labels, "first", "left").select("fp", F.coalesce("component", "first").alias("component_id"))
    return marked.join(groups, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one with the smallest id.

    Rows without an id come after all others: each text among them counts as a document of its own.
    """
    key = F.col("doc_id")
    if not docs.filter("doc_id IS NULL").isEmpty():
        wide = "decimal(20,0)"
        key = F.coalesce(key.cast(wide), (F.xxhash64("text").cast(wide) + F.lit(Decimal(1 << 64))).cast(wide))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), shingle, distance)
    left = without(keyed, groups.filter("doc_id > component_id").withColumnRenamed("doc_id", "key"), "key")
    return left.dropDuplicates(["key"]).select("row.*")
