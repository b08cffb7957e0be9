"""Removal of passages that an earlier document already holds, byte by byte.

Equal strings of ``LENGTH`` bytes are brought together by an anchor: the
smallest of the hashed :data:`GRAM`-byte substrings inside. It depends on the string's
content alone, so wherever the string occurs it has the same anchor. Only anchors
that two documents share send the text around them, their context, to be compared.
Different contexts of an anchor are indexed in a run-length compressed
Burrows-Wheeler transform, through which every context is streamed back to mark
the strings that start in a smaller document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.llm.corpus import discard, stored

LENGTH = 50
GRAM = 20
#: Bytes of text that are hashed, or indexed, at once. An index takes about 120 bytes for each.
HASHED, INDEXED = 1 << 17, 1 << 18
#: Contexts that a task handles at once.
SLICE = 2_000
#: An anchor with more contexts than this compares single strings instead of an index.
CONTEXTS = 20_000

_BASE = 0x9E3779B97F4A7C15
_TABLE = np.array([int.from_bytes(hashlib.sha256(bytes([b])).digest()[:8], "little") | 1 for b in range(256)], np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, base, np.uint64))])


_WEIGHT = _powers(_BASE, HASHED + LENGTH)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), HASHED + LENGTH)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _gram_hashes(weights: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size``-byte substring from the weights of the bytes, built up by doubling."""
    part, width, whole, done = weights, 1, None, 0
    while True:
        if size & width:
            whole = part if whole is None else whole[:len(weights) - done - width + 1] * _power(width) + part[done:]
            done += width
        if done == size:
            break
        part = part[:-width] * _power(width) + part[width:]
        width *= 2
    whole = whole ^ (whole >> np.uint64(31))
    whole = whole * np.uint64(0xBF58476D1CE4E5B9)
    return whole ^ (whole >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _pieces(texts: list[bytes], length: int):
    """Lists of ``(text number, start, piece)`` that hold about :data:`HASHED` bytes together.

    Every ``length``-byte string of the texts is in exactly one piece.
    """
    held, size = [], 0
    for nth, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), HASHED):
            piece = text[at:at + HASHED + length - 1]
            if held and size + len(piece) > HASHED:
                yield held
                held, size = [], 0
            held.append((nth, at, piece))
            size += len(piece)
    if held:
        yield held


def anchors_of(texts: list[bytes], length: int = LENGTH, gram: int = GRAM, placed: bool = True) -> tuple[np.ndarray, ...]:
    """Anchors of texts: text number, hash, hash of the context, first start, and number of starts of strings that have it.

    The starts are all starts of ``length``-byte strings, each once. Long runs, as in
    periodic text, are cut, so that a context has a bounded length. Without ``placed``
    only the first two are found.
    """
    width = length - gram + 1
    found = [tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64)[:5 if placed else 2])]
    for held in _pieces(texts, length):
        nth, at, pieces = zip(*held)
        sizes = np.array([len(p) for p in pieces])
        ends = np.cumsum(sizes)
        begins = ends - sizes
        weights = _TABLE[np.frombuffer(b"".join(pieces), np.uint8)]
        least = _least(_gram_hashes(weights, gram), width)
        # A run of starts ends where the hash changes, and with the last string of its piece.
        new = np.concatenate([[True], least[1:] != least[:-1], [True]])
        new[begins] = new[ends - length + 1] = True
        edges = np.flatnonzero(new)
        first, count = edges[:-1], np.diff(edges)
        piece = np.searchsorted(begins, first, "right") - 1
        inside = first + length <= ends[piece]
        first, count, piece = first[inside], count[inside], piece[inside]
        if not placed:
            found.append((np.array(nth)[piece], least[first]))
            continue
        cuts = -(-count // width)
        if cuts.max() > 1:
            cut = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            count = np.minimum(np.repeat(count, cuts) - cut * width, width)
            first, piece = np.repeat(first, cuts) + cut * width, np.repeat(piece, cuts)
        # Sums of weighted bytes give the hash of any stretch, brought back to its own start.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weights * _WEIGHT[:len(weights)])])
        context = (sums[first + count + length - 1] - sums[first]) * _INVERSE[first]
        start = first + (np.array(at) - begins)[piece]
        found.append((np.array(nth)[piece], least[first], context ^ (context >> np.uint64(32)), start, count))
    return tuple(np.concatenate(x) for x in zip(*found))


class RunLengthIndex:
    """Run-length compressed Burrows-Wheeler transform of a list of byte strings.

    Of the transform only the runs are kept: where each begins and which row its
    first symbol leads to. ``group`` numbers the rows whose first ``length`` symbols
    are equal, so a row's group tells all places of a long match.
    """

    def __init__(self, texts: list[bytes], length: int):
        sizes = np.array([len(t) + 1 for t in texts])
        symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
        ends = np.cumsum(sizes) - 1
        symbols[ends] = 0
        self.owner = np.repeat(np.arange(len(texts)), sizes)
        total, last = len(symbols), np.repeat(ends, sizes)

        def shifted(rank: np.ndarray, by: int) -> np.ndarray:
            """Rank of the suffix ``by`` symbols on, 0 beyond the string's end."""
            to = np.arange(total) + by
            return np.where(to <= last, rank[np.minimum(to, total - 1)] + 1, 0)

        def paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return np.unique(a * (total + 2) + b, return_inverse=True)[1]

        # Seven symbols of nine bits are ranked at once, then the width doubles.
        rank, width, prefix = np.zeros(total, np.int64), 7, None
        for k in range(7):
            to = np.arange(total) + k
            rank = rank << 9 | np.where(to <= last, symbols[np.minimum(to, total - 1)], 0)
        rank = np.unique(rank, return_inverse=True)[1]
        while 2 * width < sizes.max() or 2 * width <= length:
            if width <= length < 2 * width:
                prefix = paired(rank, shifted(rank, length - width))
            rank, width = paired(rank, shifted(rank, width)), 2 * width
        if prefix is None:
            prefix = paired(rank, shifted(rank, length - width))
        # Equal suffixes stay in the order of their texts.
        rows = np.argsort(rank * (total + 2) + shifted(rank, width), kind="stable")
        self.group = np.concatenate([[0], np.cumsum(np.diff(prefix[rows]) != 0)])
        self.place = rows
        whole = np.zeros(total, bool)
        whole[ends - sizes + 1] = True
        before = np.where(whole[rows], 0, symbols[rows - 1])
        self.start = np.concatenate([[0], np.flatnonzero(before[1:] != before[:-1]) + 1])
        head, run = before[self.start], np.diff(np.append(self.start, total))
        self.run = np.repeat(np.arange(len(head), dtype=np.int32), run)
        # Rows reached by a run's symbols follow those of smaller symbols and of earlier runs.
        order = np.argsort(head, kind="stable")
        self.target = np.empty(len(head), np.int64)
        self.target[order] = np.cumsum(run[order]) - run[order]

    def step(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that are one symbol longer."""
        run = self.run[rows]
        return self.target[run] + rows - self.start[run]


def earlier(texts: list[bytes], holders: np.ndarray, length: int = LENGTH) -> list[list[int]]:
    """For each text the starts of ``length``-byte strings that a text with a smaller holder has too.

    All texts are streamed from their ends through the index at once. From
    ``length`` symbols on, the group of a text's row gives the smallest holder.
    """
    index = RunLengthIndex(texts, length)
    least = np.full(index.group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, index.group, holders[index.owner[index.place]])
    sizes = np.array([len(t) for t in texts])
    marks: list[list[int]] = [[] for _ in texts]
    live = rows = np.arange(len(texts))  # the empty suffixes come first, in the order of the texts
    for matched in range(1, int(sizes.max()) + 1):
        going = sizes[live] >= matched
        live, rows = live[going], index.step(rows[going])
        if matched >= length:
            for k in live[least[index.group[rows]] < holders[live]]:
                marks[k].append(int(sizes[k]) - matched)
    return marks


def places_of(starts: list[int]) -> list[int]:
    """Runs of consecutive starts, each as its first start times 64 plus their number (below 64)."""
    out: list[int] = []
    for at in sorted(starts):
        if out and at == (out[-1] >> 6) + (out[-1] & 63):
            out[-1] += 1
        else:
            out.append(at * 64 + 1)
    return out


def spans_of(places: np.ndarray, length: int = LENGTH) -> list[tuple[int, int]]:
    """Union of the strings that begin at the starts in ``places`` (at least one)."""
    places = np.sort(places)
    start = places >> 6
    end = np.maximum.accumulate(start + (places & 63) - 1 + length)
    new = np.flatnonzero(start[1:] > end[:-1]) + 1
    return list(zip(start[[0, *new]].tolist(), end[[*(new - 1), -1]].tolist()))


def _bytes(text) -> bytes:
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def _anchors(docs: DataFrame, placed: bool) -> DataFrame:
    """``anchor`` and ``doc_id`` of every anchor of every text with an id.

    ``placed`` adds the hash of the context and where it is: start times 64 plus number of starts.
    """

    def found(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                nth, anchor, *where = anchors_of([_bytes(t) for t in part["text"]], placed=placed)
                out = {"anchor": anchor.view(np.int64), "doc_id": part["doc_id"].to_numpy(np.int64)[nth]}
                if placed:
                    context, first, count = where
                    out |= {"context": context.view(np.int64), "place": first * 64 + count}
                yield pd.DataFrame(out)

    schema = "anchor long, doc_id long" + ", context long, place long" * placed
    return docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(found, schema)


def _contexts(docs: DataFrame) -> DataFrame:
    """``anchor, context, doc_id, place`` for every anchor that another document has too."""
    shared = stored(
        _anchors(docs, placed=False).groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
        .filter("a < b").select("anchor"), "shared-anchors",
    )
    contexts = stored(_anchors(docs, placed=True).join(shared, "anchor"), "contexts")
    discard(shared)
    return contexts


def _texts_of(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """The bytes of contexts, each cut from the document that ``contexts`` names for it."""
    wanted = contexts.groupBy(F.col("doc_id").alias("holder")).agg(
        F.collect_list(F.struct("anchor", "context", "place", "several")).alias("wanted")
    )

    columns = ["anchor", "context", "first", "several", "bytes"]

    def cut(batches):
        rows = []
        for batch in batches:
            for doc, text, *wanted in batch.itertuples(index=False, name=None):
                data = _bytes(text)
                for anchor, context, place, several in zip(*wanted):
                    at, count = divmod(int(place), 64)
                    part = data[at:at + count + LENGTH - 1]
                    # Rows that share an id may hold another text at this place.
                    if len(part) == count + LENGTH - 1:
                        rows.append((anchor, context, doc, several, part))
                if len(rows) >= SLICE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)

    # One array of numbers for each field takes far less memory in Python than an array of structs.
    return (
        docs.select("doc_id", "text").join(wanted.hint("shuffle_hash"), F.col("doc_id") == F.col("holder"))
        .select("holder", "text", "wanted.anchor", "wanted.context", "wanted.place", "wanted.several")
        .mapInPandas(cut, "anchor long, context long, first long, several long, bytes binary")
    )


def _marked(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``anchor, context, places``: the strings of a context that a smaller document has in another context."""
    several = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("several")).filter("several > 1")
    texts = stored(_texts_of(docs, distinct.join(several, "anchor")), "context-texts")

    def indexed(batches):
        """Contexts come sorted by anchor; whole anchors are indexed together."""
        held, size = [], 0

        def flush(rows):
            every = pd.concat(rows, ignore_index=True)
            starts = earlier(every["bytes"].tolist(), every["first"].to_numpy(np.int64))
            return every.assign(places=[places_of(s) for s in starts])[["anchor", "context", "places"]][[bool(s) for s in starts]]

        for batch in (whole.iloc[at:at + SLICE] for whole in batches for at in range(0, len(whole), SLICE)):
            if size > INDEXED:
                # An anchor that goes on in this batch is finished first.
                rest = int((batch["anchor"] == held[-1]["anchor"].iloc[-1]).sum())
                if rest < len(batch):
                    yield flush([*held, batch.iloc[:rest]])
                    held, size, batch = [], 0, batch.iloc[rest:]
            held.append(batch)
            size += int(batch["bytes"].map(len).sum())
        if held:
            yield flush(held)

    schema = "anchor long, context long, places array<long>"
    by_index = (
        texts.filter(F.col("several") <= CONTEXTS).drop("several")
        .repartition("anchor").sortWithinPartitions("anchor").mapInPandas(indexed, schema)
    )
    # Anchors of very common strings: every string by itself, so that they spread over all tasks.
    single = texts.filter(F.col("several") > CONTEXTS).select(
        "anchor", "context", "first", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)).alias("at")
    ).withColumn("string", F.expr(f"substring(bytes, at + 1, {LENGTH})")).drop("bytes")
    least = single.groupBy("string").agg(F.min("first").alias("least"))
    by_string = (
        single.join(least, "string").filter("least < first")
        .groupBy("anchor", "context").agg(F.collect_list(F.col("at").cast("long") * 64 + 1).alias("places"))
    )
    marked = stored(by_index.union(by_string), "marked-contexts")
    discard(texts)
    return marked


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the byte ``spans`` to remove, for documents that have any."""
    contexts = _contexts(docs)
    distinct = stored(
        contexts.groupBy("anchor", "context").agg(F.min(F.struct("doc_id", "place")).alias("first"))
        .select("anchor", "context", "first.*"), "distinct-contexts",
    )
    marked = _marked(docs, distinct)

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def union(places: pd.Series) -> pd.Series:
        found = (spans_of(np.concatenate(parts)) for parts in places)
        return pd.Series([[{"start": a, "end": b} for a, b in spans] for spans in found], dtype=object)

    known = distinct.select("anchor", "context", F.col("doc_id").alias("first")).join(marked, ["anchor", "context"], "left")
    # A context that a smaller document holds goes whole: its own place says so in one number.
    begin = F.shiftright("place", 6) * 64
    places = F.when(F.col("doc_id") > F.col("first"), F.array("place")).otherwise(F.transform("places", lambda p: p + begin))
    placed = contexts.join(known, ["anchor", "context"]).select("doc_id", places.alias("places"))
    return (
        placed.filter("size(places) > 0").groupBy("doc_id").agg(F.collect_list("places").alias("places"))
        .select("doc_id", union("places").alias("spans"))
    )


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with what to remove in ``_spans``, NULL for most rows."""
    spans = repeated_spans(docs.select("doc_id", "text")).select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans"))
    return docs.join(spans.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"), "left").drop("_id")


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """What each document loses when every byte of a string of 50 that also starts in a smaller document goes.

    Strings are judged on the input and never cross documents. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the bytes left. A null
    text is empty. Rows that share an id are one document and are not held against
    each other; rows without an id lose nothing.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def summary(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, found in zip(text, spans):
            data, at, kept = _bytes(t), 0, hashlib.sha256()
            found = [(s["start"], s["end"]) for s in found] if found is not None else []
            for start, end in found:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            rows.append((len(data), sum(b - a for a, b in found), len(found), kept.hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_spans(docs.select("doc_id", "text")).select("doc_id", summary("text", "_spans").alias("s")).select("doc_id", "s.*")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated passages, and ``n_chars`` counted anew; every row stays.

    A character of several bytes goes only if all of them are in a repeated passage.
    """

    @F.pandas_udf("string")
    def left(text: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, found in zip(text, spans):
            if found is None or not len(found):
                out.append(t)
                continue
            data, at, kept = _bytes(t), 0, []
            inner = lambda i: i < len(data) and data[i] & 0xC0 == 0x80
            for s in found:
                start, end = s["start"], s["end"]
                while inner(start):
                    start += 1
                while inner(end):
                    end -= 1
                kept.append(data[at:start])
                at = max(end, start)
            out.append(b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass"))
        return pd.Series(out, dtype=object)

    found = _with_spans(docs.select("doc_id", "text", F.struct("*").alias("row")))
    cleaned = found.select("row", "_spans", left("text", "_spans").alias("text"))
    count = F.when(F.col("_spans").isNull(), F.col("row.n_chars")).otherwise(F.length("text")).cast("long")
    changed = {"text": F.col("text"), "n_chars": count}
    return cleaned.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
