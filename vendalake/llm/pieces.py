"""SentencePiece ids of whole texts, and texts of ids, for byte-pair models.

Text is split into marked words: a run of spaces, written as ``▁``, with what
follows. Distinct words are sorted, which lays them out as a trie in depth-first
order, and one forward table is carried along: going from a word to the next only
drops the places behind their common prefix.

In a byte-pair model the pieces of a prefix do not depend on what follows but for
the last one, and two pieces may stand side by side exactly if merging their
joined text gives them back. So the forward table keeps, for each place, the only
piece that can end there.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.llm.corpus import Memory, slices

SPACE = "▁"
#: Piece pairs that a Python worker remembers.
PAIRS = 300_000

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_BYTE = re.compile("<0x([0-9A-F]{2})>")


class PieceModel:
    """Pieces and merge order of a SentencePiece byte-pair model with byte fallback and no text normalisation."""

    def __init__(self, proto: bytes):
        import sentencepiece

        loaded = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.pieces = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
        self.bytes = {}
        self.ids = {}
        self.order = {}
        for i, piece in enumerate(self.pieces):
            if loaded.is_byte(i):
                self.bytes[int(_BYTE.fullmatch(piece)[1], 16)] = i
            elif not loaded.is_control(i) and not loaded.is_unknown(i):
                self.ids[piece] = i
                self.order[piece] = (-loaded.get_score(i), i)
        byte_of = {i: b for b, i in self.bytes.items()}
        self.written = [bytes([byte_of[i]]) if i in byte_of else piece.encode() for i, piece in enumerate(self.pieces)]
        self.longest = max(map(len, self.ids))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = Memory(25_000_000)  # ids as 32-bit integers
        # Pieces that merging never builds from their own text can't end a place.
        self.reachable = {p: p for p in self.ids if self.merged(p) == [p]}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best = min(
                ((self.order[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.order),
                default=None,
            )
            if best is None:
                break
            i = best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def adjacent(self, left: str, right: str) -> bool:
        """Whether two pieces can stand side by side."""
        known = self.pairs.get((left, right))
        if known is None:
            known = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return known

    def encode_words(self, words: list[str]) -> None:
        """Encode distinct words into :attr:`words`, sharing the forward table along common prefixes."""
        if len(self.pairs) > PAIRS:
            self.pairs.clear()
        pairs, reachable = self.pairs, self.reachable
        last: list[str] = [""]
        before = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # Only one piece fits, so short ones, which are the most frequent, are tried first.
                for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                    piece = reachable.get(word[start:end])  # one string for all places, however long the word
                    if piece:
                        left = last[start]
                        fits = pairs.get((left, piece)) if start else True
                        if fits or fits is None and self.adjacent(left, piece):
                            break
                else:
                    piece = word[end - 1]  # not in the vocabulary: written as bytes, never merged
                last.append(piece)
            before = word
            at, found = len(word), []
            while at:
                piece = last[at]
                if piece in self.ids:
                    found.append((self.ids[piece],))
                else:
                    found.append(tuple(self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")))
                at -= len(piece)
            self.words[word] = array("i", [i for part in reversed(found) for i in part]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.encode_words(self.words.missing(set().union(*split)))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, s)), np.int32) for s in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ids: the exact inverse of :meth:`encode` for texts without ``▁``."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")[1:]


_loaded: dict[bytes, PieceModel] = {}


def model(proto: bytes) -> PieceModel:
    """The model of a file's content, loaded once per Python process."""
    if proto not in _loaded:
        _loaded.clear()
        _loaded[proto] = PieceModel(proto)
    return _loaded[proto]


def encode(docs: DataFrame, proto: bytes) -> DataFrame:
    """``docs`` rows as ``doc_id`` and ``ids``; null and empty texts have an empty array. Repeated rows each count."""

    @F.pandas_udf("array<int>")
    def ids(text: pd.Series) -> pd.Series:
        return pd.Series([x for part in slices(text) for x in model(proto).encode(part)], dtype=object)

    return docs.select("doc_id", ids("text").alias("ids"))


def encode_and_check(docs: DataFrame, proto: bytes) -> DataFrame:
    """:func:`encode` with ``unchanged``: whether decoding the ids gives the text back. A null text counts as empty."""

    def both(batches):
        for batch in batches:
            at = 0
            for part in slices(batch["text"], 1 << 20):  # handed on at once, so that ids of one slice are held
                ids = model(proto).encode(part)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[at:at + len(part)].astype("Int64").array,
                    "ids": pd.Series(ids, dtype=object),
                    "unchanged": [model(proto).decode(i.tolist()) == t for i, t in zip(ids, part)],
                })
                at += len(part)

    return docs.select("doc_id", "text").mapInPandas(both, "doc_id long, ids array<int>, unchanged boolean")


def decode(encoded: DataFrame, proto: bytes) -> DataFrame:
    """``doc_id`` and ``text`` of encoded rows; a null array is an empty text."""

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return pd.Series([model(proto).decode(x) if x is not None else "" for x in ids], dtype=object)

    return encoded.select("doc_id", text("ids").alias("text"))
