"""Packing of tokenised documents into training sequences of equal attention cost."""

from __future__ import annotations

import heapq
import json
import re
import zlib
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.llm.corpus import Memory, stored, texts

CAPACITY = 2048
#: Id written after each document.
END_ID = 1
#: Tokens packed together by one task call.
GROUP_TOKENS = 1 << 25

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"

_words = Memory()
_loaded: list = []


#: How a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_vocabulary(definition: str) -> dict[bytes, int]:
    """Byte strings and ids of a tokenizer definition (JSON) whose merges follow its ids.

    The file writes a visible Latin-1 byte as its own character and numbers the others from 256 on.
    """
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    byte = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}
    parsed = json.loads(definition)
    special = {x["content"] for x in parsed["added_tokens"]}
    return {bytes(byte[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in special}


class Encoder:
    """Ids of whole texts as little-endian unsigned 32-bit bytes.

    The byte-level splitter never joins text across a single space between two
    visible characters, so words are encoded once with their leading space and
    looked up afterwards. Texts with longer runs of white space are encoded whole, and so
    are texts that hold a special token: its text is that token, as the tokenizer's library has it.
    """

    def __init__(self, definition: str):
        if not _loaded or _loaded[0] != definition:
            import tiktoken

            ranks = byte_level_vocabulary(definition)
            special = {x["content"]: x["id"] for x in json.loads(definition)["added_tokens"]}
            found = re.compile("|".join([r"\s\s", *map(re.escape, special)]))
            _loaded[:] = [definition, tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), found]
            _words.forget()
        _, self.encoding, self.unsplit = _loaded

    def _encode(self, parts: list[str]) -> list[bytes]:
        return [array("I", self.encoding.encode(x, allowed_special="all")).tobytes() for x in parts]

    def __call__(self, batch: list[str]) -> list[bytes]:
        out: list = [None] * len(batch)
        split, whole = {}, []
        for i, text in enumerate(batch):
            if not text or text[0].isspace() or text[-1].isspace() or "\0" in text or self.unsplit.search(text):
                whole.append(i)
            else:
                split[i] = text.replace(" ", "\0 ").split("\0")
        new = _words.missing(set().union(*split.values()))
        _words.update(zip(new, self._encode(new)))
        for i, words in split.items():
            out[i] = b"".join(map(_words.__getitem__, words))
        for i, ids in zip(whole, self._encode([batch[i] for i in whole])):
            out[i] = ids
        return out


def cut(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's ids, with :data:`END_ID` after the last, cut at multiples of ``capacity``.

    One row per piece with its place in the document, its length and the CRC-32 of its ids.
    """

    end = array("I", [END_ID]).tobytes()

    def pieces(batches):
        encode = Encoder(definition)
        for batch, strings in texts(batches):
            for at in range(0, len(strings), 256):
                rows = []
                for doc, ids in zip(batch["doc_id"][at:at + 256], encode(strings[at:at + 256])):
                    ids += end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start:start + 4 * capacity]
                        rows.append((doc, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
                yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES)


def assign(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: descending pieces go to the cheapest sequence with room.

    The cost of a piece is ``length + length**2 / capacity``, a linear and an
    attention part. As many sequences are opened as the tokens need; a piece that
    fits nowhere opens another. The cheapest open sequence is kept for every fill, so
    a piece compares ``capacity`` numbers at most.
    """
    order = np.argsort(-lengths, kind="stable")
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = -(-int(lengths.sum()) // capacity)
    by_fill: dict[int, list] = {0: [(0.0, i) for i in range(count)]}
    cheapest = np.full(capacity + 1, np.inf)
    cheapest[0] = 0.0
    for k in order:
        size = int(lengths[k])
        fill = int(np.argmin(cheapest[:capacity - size + 1]))
        if cheapest[fill] == np.inf:
            fill, by_fill[0] = 0, [(0.0, count)]
            count += 1
        cost, sequence = heapq.heappop(by_fill[fill])
        cheapest[fill] = by_fill[fill][0][0] if by_fill[fill] else np.inf
        number[k], offset[k] = sequence, fill
        cost += size + size * size / capacity
        heapq.heappush(by_fill.setdefault(fill + size, []), (cost, sequence))
        cheapest[fill + size] = by_fill[fill + size][0][0]
    return number, offset


def pack(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. A document is cut
    only where it exceeds a sequence: its full pieces fill sequences of their own,
    and what is left is packed by cost (:func:`assign`) within groups of about
    :data:`GROUP_TOKENS` tokens, dealt at random, so that tasks stay bounded at any
    input size. Null texts are empty: such a document is its end id alone. Repeated rows are each packed.

    One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence, without gaps from 0.
    """
    pieces = stored(cut(docs, definition, capacity), "token-pieces")
    rest = pieces.filter(F.col("length") < capacity)
    tokens = rest.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / GROUP_TOKENS))

    def packed(key, group: pd.DataFrame) -> pd.DataFrame:
        number, offset = assign(group["length"].to_numpy(), capacity)
        group["sequence_id"], group["offset"] = number * groups + key[0], offset
        return group.drop(columns="group")

    dealt = rest.withColumn("group", F.pmod(F.xxhash64("doc_id", "ids_crc32", "start"), F.lit(groups)))
    by_cost = dealt.groupBy("group").applyInPandas(packed, PACKED)
    full = pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return by_cost.unionByName(full)
