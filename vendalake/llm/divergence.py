"""How much the word use of a language's sources differs: an audit of corpus composition.

A first pass counts exactly in how many documents each term stands and keeps the
frequent ones. Their perfect hash, built in shards, gives every kept term a slot of
its own. A second pass counts the terms of each source in dense slots, after
comparing the stored term. Probabilities are integers, so that results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendalake.llm.corpus import stored

SEED = 42
#: Kept terms whose hash is broadcast at once; more terms take more passes over the texts.
PASS_TERMS = 4_000_000
#: Terms per shard of the hash, on average.
SHARD_TERMS = 20_000
#: Distinct terms, and dense slots, that a Python worker holds before it hands its counts on.
HELD = 400_000
SLOTS = 8_000_000
#: What probabilities are scaled to.
UNIT = 1_000_000_000

#: A-Z become lower case; everything below 128 that is no letter separates terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of letters a to z and of characters beyond ASCII."""
    return text.translate(_FOLD).split()


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``(lang, term, docs)``: how many rows of a language hold each term."""

    def count(batches):
        held, size = defaultdict(Counter), 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found = set(terms(text))
                held[lang].update(found)
                size += len(found)
                if size > HELD:  # at most: many of them were counted before
                    size = sum(map(len, held.values()))
                    if size > HELD:
                        yield frame(held)
                        held.clear()
                        size = 0
        yield frame(held)

    def frame(held) -> pd.DataFrame:
        rows = [(lang, term, n) for lang, counted in held.items() for term, n in counted.items()]
        return pd.DataFrame(rows, columns=["lang", "term", "docs"])

    partial = docs.select("lang", F.col("text").cast("binary").alias("text")).mapInPandas(count, "lang string, term binary, docs long")
    return partial.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def place(hashes: np.ndarray, displacement, size) -> np.ndarray:
    """Slot of each hash in a shard of ``size`` terms under a displacement."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * (2 * np.asarray(displacement, np.uint64) + np.uint64(1))
    return ((mixed ^ (mixed >> np.uint64(32))) % np.asarray(size, np.uint64)).astype(np.int64)


def bucket(hashes: np.ndarray, size) -> np.ndarray:
    """Bucket of each hash; a shard has half as many buckets as terms."""
    return ((hashes >> np.uint64(20)) % ((np.asarray(size, np.uint64) + np.uint64(1)) // np.uint64(2))).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> np.ndarray:
    """A displacement for every bucket that gives all hashes of a shard different slots without gaps.

    Large buckets are placed first. A hash alone in its bucket takes a slot that is left, stored as
    ``-1 - slot``.
    """
    size = len(hashes)
    if len(np.unique(hashes)) < size:
        raise ValueError("two terms of a shard have the same hash; choose another seed")
    buckets = bucket(hashes, size)
    members = np.split(hashes[np.argsort(buckets, kind="stable")], np.cumsum(np.bincount(buckets, minlength=(size + 1) // 2))[:-1])
    free = np.ones(size, bool)
    out = np.zeros(len(members), np.int32)
    by_size = sorted(range(len(members)), key=lambda i: -len(members[i]))
    single = [i for i in by_size if len(members[i]) == 1]
    for i in by_size[:sum(len(m) > 1 for m in members)]:
        tried = 0
        while True:
            slots = place(members[i][None, :], np.arange(tried, tried + 64)[:, None], size)
            fits = free[slots].all(1) & (np.diff(np.sort(slots, 1), axis=1) > 0).all(1)
            if fits.any():
                break
            tried += 64
        out[i] = tried + int(np.argmax(fits))
        free[slots[np.argmax(fits)]] = False
    out[single] = -1 - np.flatnonzero(free)
    return out


def build_shards(kept: DataFrame, count: int) -> DataFrame:
    """One row per language and shard: its terms in slot order, joined by spaces, and the displacements."""
    shards = max(1, -(-count // SHARD_TERMS))

    def build(key, group: pd.DataFrame) -> pd.DataFrame:
        names = group["term"].tolist()
        hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in names], np.uint64)
        found = perfect_hash(hashes)
        moved = found[bucket(hashes, len(names))]
        slots = np.where(moved < 0, -1 - moved, place(hashes, np.maximum(moved, 0), len(names)))
        ordered = b" ".join(names[i] for i in np.argsort(slots))
        return pd.DataFrame([(*key, len(names), ordered, found.tobytes())], columns=["lang", "shard", "size", "terms", "displacements"])

    # The shard is the remainder of the same hash that places a term in it.
    dealt = kept.select("lang", "term", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int").alias("shard"))
    schema = "lang string, shard int, size long, terms binary, displacements binary"
    return dealt.groupBy("lang", "shard").applyInPandas(build, schema).withColumn("shards", F.lit(shards))


class Slots:
    """The slots of one language's kept terms, from the shards of one pass."""

    def __init__(self, shards: list[tuple]):
        """``shards``: rows ``(shard, size, terms, displacements, number of all shards)``."""
        self.shards = shards[0][4]
        self.size = np.ones(self.shards, np.int64)
        self.start, self.first = np.full(self.shards, -1), np.zeros(self.shards, np.int64)
        displacements, names, at, slot = [], [], 0, 0
        for number, size, joined, moved, _ in shards:
            self.size[number], self.start[number], self.first[number] = size, slot, at
            displacements.append(np.frombuffer(moved, np.int32))
            names.append(joined)
            at, slot = at + len(displacements[-1]), slot + size
        self.displacements = np.concatenate(displacements)
        self.terms = b" ".join(names)
        spaces = np.flatnonzero(np.frombuffer(self.terms, np.uint8) == 32)
        self.ends = np.append(spaces, len(self.terms))
        self.begins = np.append(0, spaces + 1)

    def __len__(self) -> int:
        return len(self.ends)

    def term(self, slot: int) -> bytes:
        return self.terms[self.begins[slot]:self.ends[slot]]

    def add(self, counted: Counter, dense: np.ndarray) -> None:
        """Add the counts of kept terms to their slots."""
        names = list(counted)
        hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in names], np.uint64)
        shard = hashes.view(np.int64) % self.shards
        size = self.size[shard]
        moved = self.displacements[np.minimum(self.first[shard] + bucket(hashes, size), len(self.displacements) - 1)]
        slots = self.start[shard] + np.where(moved < 0, -1 - moved, place(hashes, np.maximum(moved, 0), size))
        known = self.start[shard] >= 0
        for i in np.flatnonzero(known):  # the hash sends any term somewhere, so the stored one is compared
            known[i] = self.term(slots[i]) == names[i]
        dense[slots[known]] += np.fromiter(counted.values(), np.int64, len(names))[known]


def recount(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """``(lang, source, term, n)``: occurrences of the terms of ``shards`` in each group, zeros left out."""
    by_lang = defaultdict(list)
    for lang, *shard in shards.select("lang", "shard", "size", "terms", "displacements", "shards").toLocalIterator():
        by_lang[lang].append(tuple(shard))
    sent = docs.sparkSession.sparkContext.broadcast({lang: rows for lang, rows in by_lang.items()})

    def count(batches):
        tables = {lang: Slots(rows) for lang, rows in sent.value.items()}
        held, size = defaultdict(Counter), 0
        dense: dict[tuple, np.ndarray] = {}

        def settle():
            for group, counted in held.items():
                if group not in dense:
                    if dense and sum(map(len, dense.values())) + len(tables[group[0]]) > SLOTS:
                        yield from frames()
                    dense[group] = np.zeros(len(tables[group[0]]), np.int64)
                tables[group[0]].add(counted, dense[group])
            held.clear()

        def frames():
            for group, counts in dense.items():
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": group[0], "source": group[1], "term": [tables[group[0]].term(i) for i in used], "n": counts[used]})
            dense.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                if lang in tables:
                    found = terms(text)
                    held[lang, source].update(found)
                    size += len(found)
                    if size > HELD:
                        size = sum(map(len, held.values()))
                        if size > HELD:
                            yield from settle()
                            size = 0
        yield from settle()
        yield from frames()

    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(count, "lang string, source string, term binary, n long")


def probability(count: Column) -> Column:
    """``1 + floor(UNIT * (count + 2) / (total + 2 * kept))`` in exact integers."""
    above = (count + 2).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return (1 + F.call_function("div", above, F.col("total") + 2 * F.col("kept"))).cast("long")


def difference(p: Column, q: Column) -> Column:
    """``floor((p - q)**2 / (p + q))``; both are at most ``UNIT + 1``, so a long holds the square."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def audit(docs: DataFrame, least_docs: int = 10, top: int = 10, pass_terms: int = PASS_TERMS) -> DataFrame:
    """Compare every source of a language with the others and with the whole language.

    Terms found in at least ``least_docs`` rows of a language are kept. Part ``pair`` gives every
    other source of the language and the difference summed over all kept terms; part ``term`` the ``top``
    terms that a source uses more than its language does. Null texts, languages and
    sources count as empty text, and rows repeated with their id as documents of their own. A
    group without kept terms still is compared.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 in each group and part).
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = stored(document_frequencies(docs).filter(F.col("docs") >= least_docs), "kept-terms")
    count = kept.count()
    shards = stored(build_shards(kept, count), "term-shards")
    passes = max(1, -(-count // pass_terms))
    found = None
    for k in range(passes):
        part = recount(docs, shards.filter(F.col("shard") % passes == k))
        found = part if found is None else found.union(part)
    counts = stored(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "source-terms")

    groups = (
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used")), ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left")
        .na.fill(0, ["total", "used", "kept"])
        .withColumn("unused", F.when(F.col("kept") > 0, probability(F.lit(0))))  # p of a term that the group lacks
    )
    groups = stored(groups, "source-groups")
    used = stored(
        counts.join(groups, ["lang", "source"]).select("lang", "source", "term", probability(F.col("n")).alias("p"), "unused"), "source-shares"
    )
    return _pairs(groups, used).unionByName(_terms(counts, used, top))


def _pairs(groups: DataFrame, used: DataFrame) -> DataFrame:
    """Part ``pair``. Terms that only one of two sources has depend on the other only through its
    ``unused`` share, so they are added up by share; only terms that both have are matched."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("q0"), F.col("used").alias("item_used"))
    shares = used.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
    alone = (
        shares.join(other, "lang").filter(F.col("source") != F.col("item"))
        .groupBy("lang", "source", "item").agg(F.sum(F.col("terms") * difference(F.col("p"), F.col("q0"))).alias("value"))
    )
    mirrored = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    partner = used.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("unused").alias("q0"))
    p, p0, q, q0 = (F.col(c) for c in ("p", "unused", "q", "q0"))
    both = (
        used.join(partner, ["lang", "term"]).filter(F.col("source") < F.col("item"))
        .groupBy("lang", "source", "item")
        .agg(F.sum(difference(p, q) - difference(p, q0) - difference(p0, q) + difference(p0, q0)).alias("value"))
    )
    both = both.union(both.select("lang", "item", "source", "value"))
    rest = groups.join(other, "lang").filter(F.col("source") != F.col("item")).select(
        "lang", "source", "item",
        F.coalesce((F.col("kept") - F.col("used") - F.col("item_used")) * difference(p0, q0), F.lit(0)).alias("value"),
    )
    values = (
        alone.unionByName(mirrored).unionByName(both).unionByName(rest)
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    return _ranked(values, "pair")


def _terms(counts: DataFrame, used: DataFrame, top: int) -> DataFrame:
    """Part ``term``: each source against its language."""
    language = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    totals = language.groupBy("lang").agg(F.sum("n").alias("total"), F.count("*").alias("kept"))
    whole = language.join(totals, "lang").select("lang", "term", probability(F.col("n")).alias("q"))
    values = used.join(whole, ["lang", "term"]).filter("p > q").select(
        "lang", "source", F.col("term").cast("string").alias("item"), difference(F.col("p"), F.col("q")).alias("value")
    )
    return _ranked(values, "term").filter(F.col("rank") <= top)


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
