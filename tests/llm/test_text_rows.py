"""Fingerprints, secrets, quality rules and packing against plain Python on small rows.

All texts, and the credentials in them, are made up for these tests.
"""

import hashlib
import os
import random
import re
import zlib

import pytest
import xxhash

from vendalake.llm import packing, rules, secrets, simhash

SCHEMA = "doc_id long, text string, n_chars long, source string"
WORDS = ["alpha", "Beta", "gamma", "délta", "eps", "zeta", "eta", "theta", "iota", "kappa", "lambda", "mu"]


def corpus():
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    long = say(300)
    texts = [long, long, long + " tail", say(30), say(30), None, "", " \n\t ", "one", "one two", say(6000),
             "line one here\nline one here\n\nline two\nline one here", "a b c d e f g h " * 9 + say(12),
             "### ||| %%% " * 20, "x" * 5000, "é ü 😀 words with code points " * 8, say(40) + "\r\nend "]
    rows = [(i * 3, t, len(t or ""), "s") for i, t in enumerate(texts)]
    return rows + [(None, long, 5, None), (3, long, 5, "again")]


def secret_rows():
    key = "AKIA" + "Q7" * 8
    texts = [
        f'password = "hunter2hunter2" and {key} 😀 token: abc token:abcdefghi', "api_key=api_key: longvalue12",
        "ApiKey='" + "a1" * 20 + "'", "deadbeef" * 5 + " " + "f" * 31 + "g", key * 2, "PASSWD: short", None, "", "plain words",
        "secret=" + "0123456789abcdef" * 3, "token=" * 400 + "abcdefgh1",
    ]
    return [(i, t, len(t or ""), "s") for i, t in enumerate(texts)] + [(0, texts[0], 1, "again"), (None, texts[0], 1, None)]


def test_fingerprints_and_groups(spark):
    rows = corpus()

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    marks = [plain(r[1]) for r in rows]
    ids = [r[0] for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            for j in range(len(rows)):
                if bin(marks[i] ^ marks[j]).count("1") <= 2 or (ids[i] is not None and ids[i] == ids[j]):
                    group[i] = group[j] = min(group[i], group[j])
    smallest = {g: min(i for i, h in zip(ids, group) if h == g and i is not None) for g in set(group)}
    want = sorted((str(i), f"{m:016x}", smallest[g]) for i, m, g in zip(ids, marks, group))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == want
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))


def test_one_row_of_each_group_stays(spark):
    one, two, three = "a text given again and again", "another text without an id", "a third text without any id"
    rows = [(4, one), (4, one), (None, one), (9, one), (None, two), (None, two), (None, three)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(4, one), (None, two), (None, three)]))


def plain_secrets(text):
    found = []
    for k, (kind, pattern, least, group) in enumerate([
        ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 1),
        ("access", "AKIA[A-Z0-9]+", 16, 0), ("hex", "[0-9a-f]+", 32, 0),
    ]):
        for m in re.finditer(pattern, text or "", re.I if kind == "assign" else 0):
            if len(m[group]) >= least:
                found.append((m.start(), k, kind, m.end()))
    return sorted(found)


def test_secret_spans_and_ledger(spark, scratch_dir):
    rows = secret_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    ledger = f"{scratch_dir}/ledger"
    want = []
    for i, text, *_ in rows:
        found = plain_secrets(text)
        spans = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in found)
        kinds = [f[2] for f in found]
        want.append((str(i), *(kinds.count(k) for k in ("assign", "access", "hex")), hashlib.sha256(spans.encode()).hexdigest(), spans))
    read = lambda d: sorted((str(r[0]), *r[1:]) for r in secrets.digest(secrets.scan(d, ledger)).collect())
    assert read(docs) == sorted(want)
    scanned = spark.read.parquet(ledger).count()
    assert scanned == 3 * len({r[1] or "" for r in rows}) + 3  # one row is repeated with its id
    assert read(docs) == sorted(want) and spark.read.parquet(ledger).count() == scanned
    more = docs.union(spark.createDataFrame([(99, "token=brandnewvalue", 9, "s")], SCHEMA))
    assert len(read(more)) == len(rows) + 1 and spark.read.parquet(ledger).count() == scanned + 3


def test_redaction_keeps_rows_and_clean_texts(spark, scratch_dir):
    rows = secret_rows()
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS blob2", "1 AS spans")
    got = secrets.redact(docs, f"{scratch_dir}/ledger")
    assert got.columns == docs.columns

    def plain(text, n):
        found, out, at = plain_secrets(text), "", 0
        if not found:
            return text, n
        for a, _, _, b in found:
            if a >= at:
                out += text[at:a] + "[secret]"
            at = max(at, b)
        return out + text[at:], len(out + text[at:])

    assert sorted(map(str, ((r.doc_id, r.text, r.n_chars) for r in got.collect()))) == sorted(
        str((i, *plain(t, n))) for i, t, n, _ in rows
    )


def test_rule_counts(spark):
    rows = corpus()

    def plain(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {r for r in runs if runs.count(r) > 1} if len(runs) < 2000 else set()
        covered = {i + k for i, r in enumerate(runs) if r in twice for k in range(8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))

    got = rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
    assert sorted((str(r.doc_id), key(r)) for r in got) == sorted((str(r[0]), plain(r[1])) for r in rows)
    verdict = {r.doc_id: r.failed for r in got}
    assert verdict[0] is None and verdict[15] == "few_words" and verdict[36] is not None


def test_rules_on_an_empty_table(spark, scratch_dir):
    none = spark.createDataFrame([], SCHEMA)
    assert rules.judge(none).count() == 0
    assert secrets.scan(none, f"{scratch_dir}/ledger").count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert packing.pack(none, definition()).count() == 0


def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition())
    rows = corpus() + [(100, "  two  spaces\n\nand <|endoftext|> it's 12:30 ", 1, "s"), (101, "a \n b\n c\x00d e", 1, "s")]
    ids = {}
    for i, text, *_ in rows:
        found = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        ids.setdefault(i, found)
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA), definition()).collect()
    held, by_sequence = {}, {}
    for p in pieces:
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert len(part) == p.length and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
        held.setdefault(p.doc_id, []).append((p.start, p.length))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, found in ids.items():
        copies = sum(r[0] == i for r in rows)
        assert sum(n for _, n in held[i]) == copies * len(found)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_long_texts_without_spaces_are_not_remembered():
    from vendalake.llm.corpus import Memory

    known = Memory(limit=1000)
    for word in ("x" * 5000, "short", "y" * 5000, "short"):
        assert known.missing({word}) == [word]
        known[word] = 1
        assert len(known) == 1
    assert known.missing({"short"}) == []


def test_stages_keep_columns_of_any_name(spark, scratch_dir):
    from vendalake.llm import repeats, toxicity

    import numpy as np

    names = ["_key", "key", "row", "_id", "_spans", "_toxicity", "score", "spans", "component_id", "fp"]
    text = "a passage that two documents hold, of more than fifty bytes in all"
    docs = spark.createDataFrame([(1, text, 66), (2, text + " and more", 75), (3, None, None)], "doc_id long, text string, n_chars long")
    docs = docs.selectExpr("*", *(f"'{n}' AS {n}" for n in names))
    unlabelled = toxicity.fit([], np.array([]))
    for kept, rows in ((simhash.keep_first(docs), 3), (repeats.remove_repeats(docs), 3), (toxicity.keep_clean(docs, unlabelled), 3),
                       (secrets.redact(docs, f"{scratch_dir}/ledger"), 3)):
        found = kept.collect()
        assert kept.columns == docs.columns and len(found) == rows
        assert all(r[n] == n for r in found for n in names)


def test_packing_prefers_cheap_sequences():
    import numpy as np

    number, offset = packing.assign(np.array([1000, 900, 600, 500, 48]), 2048)
    assert number.tolist() == [0, 1, 1, 0, 0] or len(set(number)) == 2
    assert offset[0] == 0
