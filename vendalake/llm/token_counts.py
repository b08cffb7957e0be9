"""Exact token counts at every prefix of a text, for byte-level byte-pair tokenizers.

Adding a character to a text changes only its last few tokens, so a forward pass
finds the count of every prefix: the last token of a prefix is the one that can
stand beside the last token of what is left before it. The counts are stored as
signed steps, one byte per character. Any question about a budget is then a sum
over stored bytes; no text is encoded again.
"""

from __future__ import annotations

import json
from array import array

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.llm.corpus import Memory, slices
from vendalake.llm.packing import byte_level_vocabulary

#: Pairs of neighbouring tokens that a Python worker remembers.
PAIRS = 1_000_000

#: White space followed by other characters. The splitter always cuts between such stretches.
_STRETCH = regex.compile(r"\s*\S+|\s+")
_BLANK = regex.compile(r"\s*")
#: How the splitter divides a stretch behind its white space.
_PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+")
_SHORTENED = {"'re", "'ve", "'ll"}


class PrefixCounter:
    """Counts of one tokenizer definition (JSON text), with the stretches seen so far."""

    def __init__(self, definition: str):
        self.order = byte_level_vocabulary(definition)
        self.longest = max(map(len, self.order))
        special = [x["content"] for x in json.loads(definition)["added_tokens"]]
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.known = Memory()

    def merged(self, text: bytes) -> list[bytes]:
        """Tokens of a few bytes by merging the best neighbours, leftmost first."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranks = [self.order.get(a + b, len(self.order)) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.order):
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` can follow ``left`` (empty: begin a word)."""
        fits = self.pairs.get((left, right))
        if fits is None:
            fits = self.pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return fits

    def words(self, words: set[str]) -> dict[str, bytes]:
        """Steps of the count within each of the splitter's words, carried along common beginnings."""
        order, pairs, longest = self.order, self.pairs, self.longest
        found, last, counts, steps, before = {}, [b""], array("i", [0]), bytearray(), b""
        for word in sorted(words):
            data = word.encode()
            shared = 0
            for a, b in zip(data, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], counts[shared + 1:], steps[shared:]
            for end in range(shared + 1, len(data) + 1):
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    token = data[start:end]
                    if token in order:
                        left = last[start]
                        fits = pairs.get((left, token))
                        if fits or fits is None and self.adjacent(left, token):
                            break
                last.append(token)
                count = counts[start] + 1
                steps.append(count - counts[-1] & 255)
                counts.append(count)
            before = data
            if len(data) == len(word):
                found[word] = bytes(steps)
            else:  # a character's step is the sum of its bytes' steps
                ends = [0, *(i for i, b in enumerate(data[1:] + b" ", 1) if b & 0xC0 != 0x80)]
                found[word] = bytes([counts[b] - counts[a] & 255 for a, b in zip(ends, ends[1:])])
        for word in _SHORTENED.intersection(found):  # cut there, the apostrophe and the letter are two words
            found[word] = bytes([1, 1, sum(found[word]) - 2 & 255])
        return found

    def stretches(self, stretches: list[str]) -> list[bytes]:
        """Steps of the count from character to character within each stretch."""
        split, words = [], set()
        for text in stretches:
            if text[0] == " " and text[1:].isalpha():
                split.append((0, 0, (text,)))
                words.add(text)
                continue
            blank = _BLANK.match(text).end()
            spaced = text[blank - 1:blank] == " "
            parts = _PART.findall(text, blank - spaced)
            words.update(parts)
            if blank > spaced or not parts:
                words |= {text[:blank], text[blank - 1]}
            split.append((blank, spaced, parts))
        steps = self.words(words)
        out = []
        for text, (blank, spaced, parts) in zip(stretches, split):
            if parts and blank == spaced:
                out.append(b"".join([steps[x] for x in parts]))
                continue
            run = steps[text[:blank]]
            if parts:
                # The last blank belongs to the word behind it if it is a space, and else stands alone.
                first = steps[parts[0]]
                step = sum(first[:1 + spaced]) - run[-1] + (0 if spaced else sum(steps[text[blank - 1]]))
                run += bytes([step & 255]) + first[1 + spaced:] + b"".join([steps[x] for x in parts[1:]])
            out.append(run)
        return out

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Steps of every text. A special token's text counts as one token once it is complete."""
        if len(self.pairs) > PAIRS:
            self.pairs.clear()
        split, tails = [], {}
        for i, text in enumerate(texts):
            if self.special and self.special.search(text):
                tails[i] = self.special.split(text)
                split.append([])
            else:
                split.append(_STRETCH.findall(text))
        new = self.known.missing(set().union(*split))
        self.known.update(zip(new, self.stretches(new)))
        out = [b"".join(map(self.known.__getitem__, x)) for x in split]
        for i, parts in tails.items():
            out[i] = b"".join(self.before_special(*parts[k:k + 2]) for k in range(0, len(parts), 2))
        return out

    def before_special(self, text: str, special: str = "") -> bytes:
        """Steps of ordinary text and the special token behind it, whose beginnings still are ordinary text."""
        whole = _STRETCH.findall(text)
        plain = b"".join(self.stretches(whole))
        if not special:
            return plain
        cut = len(text) - len(whole[-1]) if whole else 0
        open_end = plain[:cut] + b"".join(self.stretches(_STRETCH.findall(text[cut:] + special[:-1])))
        total = int(np.frombuffer(plain, np.int8).sum(dtype=np.int64)) + 1
        last = total - int(np.frombuffer(open_end, np.int8).sum(dtype=np.int64))
        return open_end + np.int8(last).tobytes()


_loaded: dict[str, PrefixCounter] = {}


def _counter(definition: str) -> PrefixCounter:
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = PrefixCounter(definition)
    return _loaded[definition]


def prefix_steps(text: Column, definition: str) -> Column:
    """The stored form of a text's counts: one signed byte per character; their running sum is the count.

    ``definition`` is the JSON text of a byte-level BPE tokenizer whose merges follow its ids. A null
    text counts as empty.
    """

    @F.pandas_udf("binary")
    def steps(texts: pd.Series) -> pd.Series:
        count = _counter(definition)
        return pd.Series([x for part in slices(texts) for x in count(part)], dtype=object)

    return steps(text)


def within(steps: Column, limit: int) -> Column:
    """``n_tokens`` of the whole text, and ``fitting_chars``: the longest prefix of at most ``limit`` tokens."""

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def answered(stored: pd.Series) -> pd.DataFrame:
        rows = []
        for x in stored:
            counts = np.cumsum(np.frombuffer(x, np.int8), dtype=np.int64)
            total = int(counts[-1]) if len(counts) else 0
            # The count can fall when a character completes a token, so the last fitting place decides.
            rows.append((total, len(counts) if total <= limit else int(np.flatnonzero(np.append(0, counts) <= limit)[-1])))
        return pd.DataFrame(rows, columns=["n_tokens", "fitting_chars"])

    return answered(steps)


def count_tokens(docs: DataFrame, definition: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars`` of every row of ``docs``.

    Null and empty texts have no tokens. Repeated rows, and rows without an id, are each answered.
    """
    answers = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        within(prefix_steps(F.col("text"), definition), limit).alias("answer"),
    )
    return answers.select(
        "doc_id", "n_bytes", "answer.n_tokens", (F.col("answer.n_tokens") > limit).alias("over_limit"), "answer.fitting_chars"
    )
