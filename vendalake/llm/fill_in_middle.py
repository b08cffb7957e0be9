"""Fill-in-the-middle examples: a text's middle moved behind its prefix and suffix.

The text is cut at line ends. Sentinels are written into its bytes where the parts
begin, and two neighbouring parts change places by three reversals within the
same buffer. The same rotation takes them back, so every text can be restored.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.llm.corpus import slices

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes that a reversal copies at once.
BLOCK = 1 << 16

ARRANGED = "n long, form string, prefix_chars long, middle_chars long, output string"


def reverse(buffer: bytearray, start: int, end: int) -> None:
    """Reverse ``buffer[start:end]`` in place, exchanging blocks from both ends."""
    while end - start > 1:
        size = min(BLOCK, (end - start) // 2)
        head = buffer[start:start + size]
        buffer[start:start + size] = buffer[end - size:end][::-1]
        buffer[end - size:end] = head[::-1]
        start, end = start + size, end - size


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Let ``buffer[start:middle]`` and ``buffer[middle:end]`` change places."""
    reverse(buffer, start, middle)
    reverse(buffer, middle, end)
    reverse(buffer, start, end)


def line_ends(text: bytes) -> list[int]:
    """Places where the text can be cut: its start and the end of each line."""
    cuts, at = [0], text.find(b"\n")
    while at >= 0:
        cuts.append(at + 1)
        at = text.find(b"\n", at + 1)
    if cuts[-1] < len(text):
        cuts.append(len(text))
    return cuts


def draws(doc_id, seed: int) -> list[int]:
    """Four unsigned 32-bit numbers that depend on a document's id and the seed alone."""
    name = hashlib.sha256(f"{seed}:{'' if pd.isna(doc_id) else int(doc_id)}".encode()).digest()
    return [int.from_bytes(name[i:i + 4], "big") for i in (0, 4, 8, 12)]


def arrange(doc_id, text: str, seed: int, percent: int, suffix_first: int) -> tuple:
    """``(lines, form, prefix characters, middle characters, output)`` of one text."""
    data = bytearray(text, "utf-8")
    cuts = line_ends(data)
    first, second, chance, order = draws(doc_id, seed)
    if not data or chance % 100 >= percent or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(cuts) - 1, "plain", None, None, text
    a, b = sorted((cuts[first % len(cuts)], cuts[second % len(cuts)]))
    sizes = len(data[:a].decode()), len(data[a:b].decode())
    data[b:b], data[a:a], data[:0] = SUFFIX, MIDDLE, PREFIX
    middle, suffix = a + len(PREFIX), b + len(PREFIX + MIDDLE)
    form = "spm" if order % 100 < suffix_first else "psm"
    exchange(data, 0 if form == "spm" else middle, suffix, len(data))
    return len(cuts) - 1, form, *sizes, data.decode()


def rebuild(output: str, form: str) -> str:
    """The text that :func:`arrange` was given."""
    if form == "plain":
        return output
    data = bytearray(output, "utf-8")
    if form == "spm":
        exchange(data, 0, data.index(PREFIX), len(data))
    else:
        exchange(data, data.index(SUFFIX), data.index(MIDDLE), len(data))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(mark)
        del data[at:at + len(mark)]
    return data.decode()


def transform(docs: DataFrame, seed: int, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id``, lines ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    ``percent`` of the documents are rearranged, and ``suffix_first`` of a hundred of these
    begin with their suffix (``spm``), the others with their prefix (``psm``). Empty and null texts, and
    texts that hold a sentinel, stay ``plain``. The cuts depend on the id and the seed, so rows
    repeated with their id are cut alike; rows without an id share one draw.
    """

    @F.pandas_udf(ARRANGED)
    def arranged(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        strings = (text for part in slices(texts) for text in part)
        rows = [arrange(i, text, seed, percent, suffix_first) for i, text in zip(ids, strings)]
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    made = docs.select("doc_id", arranged("doc_id", "text").alias("made"))
    return made.select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The original text of a transformed row."""

    @F.pandas_udf("string")
    def texts(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([rebuild(o, f) for o, f in zip(outputs, forms)], dtype=object)

    return texts(output, form)
