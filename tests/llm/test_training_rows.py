"""Token counts, fill-in-the-middle texts and source comparison against plain Python. All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from vendalake.llm import divergence, fill_in_middle, token_counts

SCHEMA = "doc_id long, text string, n_tokens string"


def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def mixed_texts(count, seed=1):
    parts = ["a", " ", "  ", "\n", "\t", "'re", "'s", "'", "12", "é", "漢字", "😀", "<|endoftext|>", "<|end", "hello", " World", "!!", "\x1c",
             "don't", "____", "        ", "\r\n", " ", "x" * 300]
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 9))) for _ in range(count)]


def test_every_prefix_has_the_tokenizers_count():
    from tokenizers import Tokenizer

    library, count = Tokenizer.from_str(definition()), token_counts.PrefixCounter(definition())
    texts = mixed_texts(150)
    for text, steps in zip(texts, count(texts)):
        want = [len(library.encode(text[:i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        assert np.cumsum(np.frombuffer(steps, np.int8), dtype=int).tolist() == want, repr(text)


def test_counts_and_budgets_of_documents(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition())
    texts = [None, "", " ", "one", "one", *mixed_texts(40, 2), "many words " * 3000, "z" * 60000]
    rows = [(i if i != 7 else None, t, "clash") for i, t in enumerate(texts)]
    got = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), definition(), limit=9).collect()
    assert len(got) == len(rows)
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for row in got:
        text = texts[7 if row.doc_id is None else row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), size(text), size(text) > 9)
        assert size(text[:row.fitting_chars]) <= 9
        assert all(size(text[:k]) > 9 for k in range(row.fitting_chars + 1, min(len(text), row.fitting_chars + 50) + 1))
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), definition(), 9).count() == 0


def test_middles_move_and_come_back(spark):
    rng = random.Random(4)
    texts = [None, "", "\n", "one line", "a\nb\nc\n", "a\r\nb", "has <S> inside\nand more", "é\n漢字\n😀\n<P\n>S<\n", "line\n" * 40000, "x" * 200001]
    texts += ["\n".join(rng.choice(["", "ab", "ç d", "<", "<M"]) for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    rows = [(i if i != 5 else None, t, "clash") for i, t in enumerate(texts)] + [(3, "one line", "again")]
    made = fill_in_middle.transform(spark.createDataFrame(rows, SCHEMA), seed=7)
    got = made.withColumn("back", fill_in_middle.restored(made["output"], made["form"])).collect()
    assert len(got) == len(rows)
    for row in got:
        text = texts[5 if row.doc_id is None else row.doc_id] or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        name = hashlib.sha256(f"7:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h1, h2, _, h4 = (int(name[i:i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text):
            want = ("plain", None, None, text)
        elif h4 % 100 < 50:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == want
        assert row.n == len(units) and row.back == text
    assert {r.form for r in got} == {"plain", "spm", "psm"}
    none = fill_in_middle.transform(spark.createDataFrame(rows, SCHEMA), seed=7, percent=0)
    assert {r.form for r in none.select("form").distinct().collect()} == {"plain"}
    assert fill_in_middle.transform(spark.createDataFrame([], SCHEMA), seed=7).count() == 0


def test_reversal_of_long_buffers():
    data = bytes(range(256)) * 1100
    for start, end in ((0, len(data)), (3, len(data) - 4), (5, 5), (5, 6), (7, 140001)):
        buffer = bytearray(data)
        fill_in_middle.reverse(buffer, start, end)
        assert buffer == data[:start] + data[start:end][::-1] + data[end:]


def audited(rows, least, top):
    """The comparison by direct sums over all terms."""
    rows = [tuple(x or "" for x in r[1:4]) for r in rows]
    words = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    out = []
    for lang in {r[0] for r in rows}:
        docs = Counter(w for r in rows if r[0] == lang for w in set(words(r[2])))
        kept = sorted(w for w, n in docs.items() if n >= least)
        counts = {s: Counter(w for r in rows if r[:2] == (lang, s) for w in words(r[2]) if w in set(kept)) for s in {r[1] for r in rows if r[0] == lang}}
        counts[None] = sum(counts.values(), Counter())
        share = {s: {w: 1 + 1000000000 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept)) for w in kept} for s, c in counts.items()}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s in counts:
            if s is None:
                continue
            pairs = [(-sum(f(share[s][w], share[o][w]) for w in kept), o.encode()) for o in counts if o not in (None, s)]
            terms = [(-f(share[s][w], share[None][w]), w.encode()) for w in kept if counts[s][w] and share[s][w] > share[None][w]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                out += [(lang, s, part, i.decode(), -v, k) for k, (v, i) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def source_rows():
    rng = random.Random(8)
    words = ["Alpha", "beta", "gamma", "délta", "Ünder", "漢字", "x1y", "it's", "zeta-eta", "rare", *(f"w{a}{b}" for a in "abcde" for b in "abcdefgh")]
    rows = [(i, rng.choice(["en", "de", None]), rng.choice(["web", "News", "é", "", None]), " ".join(rng.choices(words, k=rng.randrange(1, 60))), 1)
            for i in range(150)]
    return rows + [(900, "en", "silent", "123 !!", 1), (901, "en", "none", None, 1), (902, "fr", "web", "seul", 1), (903, "fr", "news", "", 1),
                   rows[0], (None, "en", "web", "alpha beta", 1)]


def test_sources_are_compared_exactly(spark):
    rows = source_rows()
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, term int")
    want = audited(rows, 10, 3)
    assert sorted(map(tuple, divergence.audit(docs, least_docs=10, top=3).collect())) == want
    assert {r[2] for r in want} == {"pair", "term"}


def test_recount_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_TERMS", 5)
    docs = spark.createDataFrame(source_rows(), "doc_id long, lang string, source string, text string, term int")
    whole = sorted(map(tuple, divergence.audit(docs, least_docs=2).collect()))
    assert sorted(map(tuple, divergence.audit(docs, least_docs=2, pass_terms=20).collect())) == whole


def test_no_documents_have_no_differences(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert divergence.audit(empty).count() == 0


def test_perfect_hash_fills_every_slot():
    rng = np.random.default_rng(2)
    for size in (1, 2, 3, 50, 5000):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        moved = divergence.perfect_hash(hashes)[divergence.bucket(hashes, size)]
        slots = np.where(moved < 0, -1 - moved, divergence.place(hashes, np.maximum(moved, 0), size))
        assert sorted(slots.tolist()) == list(range(size))
