"""Repeated passages, vectors, pages, pieces, classifiers and the pipeline on small rows.

All texts, insults included, are made up for these tests.
"""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from vendalake.llm.corpus import Memory
from vendalake.llm import pieces, quality, queries, repeats, toxicity, vectors, wrappers

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INSULTS = ["grumbok", "snarfel", "plonkard"]


def say(rng, n):
    return " ".join("".join(rng.choice(["ba", "lo", "mi", "té", "ru", "san", "der"]) for _ in range(rng.randrange(1, 5))) for _ in range(n))


def passages():
    rng = random.Random(4)
    shared, other = say(rng, 40), say(rng, 25)
    texts = [say(rng, 60) + shared, shared + say(rng, 30), say(rng, 9) + shared[20:120] + other, other, other, None, "",
             "z" * 400, "y" + "z" * 120, shared[:49], "é" * 60, "xé" + "é" * 40, say(rng, 5000) + shared + "!"]
    texts += [shared[i:i + 70] + say(rng, 3) for i in range(0, 60, 7)]
    rng.shuffle(texts)
    return [(i * 2 + 1, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(None, shared, None, None, 1)]


def removed(rows):
    """Positions to remove by id, straight from the definition."""
    first, out = {}, {}
    for i, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                gone.update(range(at, at + 50))
        out[i] = gone
    return out


@pytest.mark.parametrize("contexts", [repeats.CONTEXTS, 1])
def test_repeated_bytes(spark, monkeypatch, contexts):
    monkeypatch.setattr(repeats, "CONTEXTS", contexts)
    rows = passages()
    gone = removed(rows)
    want = []
    for i, text, *_ in rows:
        data, cut = (text or "").encode(), gone.get(i, set())
        left = bytes(b for at, b in enumerate(data) if at not in cut)
        spans = sum(at - 1 not in cut for at in cut)
        want.append((str(i), len(data), len(cut), spans, hashlib.sha256(left).hexdigest()))
    got = repeats.repeated_bytes(spark.createDataFrame(rows, SCHEMA))
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == sorted(want)


def test_contexts_are_indexed_in_small_groups(spark, monkeypatch):
    whole = repeats.earlier

    def bounded(texts, holders):
        assert sum(map(len, texts)) < 8_000
        return whole(texts, holders)

    monkeypatch.setattr(repeats, "earlier", bounded)
    monkeypatch.setattr(repeats, "INDEXED", 2_000)
    monkeypatch.setattr(repeats, "SLICE", 10, raising=False)
    rng = random.Random(5)
    shared = [say(rng, 30) for _ in range(200)]
    rows = [(i, say(rng, 3) + shared[i % 200] + say(rng, 3), "en", "s", 1) for i in range(400)]
    gone = removed(rows)
    got = repeats.repeated_bytes(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {i: len(gone[i]) for i, *_ in rows}


def test_removing_repeats_keeps_rows_and_characters(spark):
    rows = passages()
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "7 AS spans")
    got = repeats.remove_repeats(docs)
    assert got.columns == docs.columns and got.count() == len(rows)
    gone = removed(rows)
    for r in got.collect():
        before = next(t for i, t, *_ in rows if i == r.doc_id)
        if not gone.get(r.doc_id):
            assert r.text == before
        else:
            assert "�" not in r.text and r.n_chars == len(r.text) < len(before)


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [b + rng.normal(size=16) * s for b in base for s in (0.0, 0.05, 0.2, 0.3)]
    table = [(i * 3, [float(x) for x in r]) for i, r in enumerate(rows)]
    table += [(1, table[5][1]), (4, table[5][1]), (7, None), (10, []), (13, [0.0] * 16), (16, [float("nan")] * 16),
              (19, [None] * 16), (22, [float("inf")] + [1.0] * 15), (None, table[0][1])]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in table[:242]}
    ids = sorted(unit)
    close = np.stack([unit[i] for i in ids])
    close = close @ close.T >= 0.95
    group = {i: i for i, _ in table}
    for _ in ids:
        for a, i in enumerate(ids):
            group[i] = min(group[ids[b]] for b in np.flatnonzero(close[a]))
    want = {i: (0, i, True) for i, _ in table}
    want |= {i: (int(close[a].sum()) - 1, group[i], group[i] == i) for a, i in enumerate(ids)}
    for block in (4096, 50):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(vectors, "BLOCK", block)
            got = vectors.near_duplicates(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()
        assert len(got) == len(table) and {r.vec_id: tuple(r[1:]) for r in got} == want


def test_cells_find_nearly_all_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 20)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(500, 32))
    rows = np.concatenate([base, base + rng.normal(size=base.shape) * 0.2])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    true = int((unit @ unit.T >= 0.95).sum()) - len(rows)
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = vectors.near_duplicates(df).agg({"n_links": "sum"}).first()[0]
    assert 0.97 * true <= found <= true


def test_no_link_is_lost_between_cells(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 2)
    unit = np.random.default_rng(6).normal(size=(400, 3))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(unit)], "vec_id long, embedding array<double>")
    want = dict(enumerate(((unit @ unit.T >= 0.95).sum(1) - 1).tolist()))
    for block in (4096, 16):
        monkeypatch.setattr(vectors, "BLOCK", block)
        assert {r.vec_id: r.n_links for r in vectors.near_duplicates(df).collect()} == want


def page(body, extra=""):
    return (f"<!DOCTYPE html><html><head><title>T</title><script>var p='</p>';</script></head><body>"
            f"<nav><ul><li><a href=/>Home</a><li>More</ul></nav>{extra}{body}"
            f"<div class='comments'><p>First!</p></div><footer>&copy; me</footer></body></html>")


def test_page_texts(spark):
    rows = [
        (1, "http://A.example/1", page("<article><h1>One &amp; two</h1><p>a<b>b</b>\n c<br>d<p>e<ul><li>f</ul></article>"), "x"),
        (2, "http://a.example:80/2", page("<article><h1>Other</h1><aside>see also</aside><p>text</article>", "<div class=ad>Buy</div>"), "x"),
        (3, "https://b.example", page("<div id=story7><p>no article tag here</p></div>"), "x"),
        (4, "https://b.example/x", "", "x"), (5, None, None, "x"), (6, "nonsense", "just words < here", None),
        (7, "http://deep.example", "<div>" * 3000 + "deep text", "x"), (6, "nonsense", "just words < here", None),
    ]
    want = {1: "One & two\n\nab c d\n\ne\n\nf", 2: "Other\n\ntext", 3: "no article tag here", 4: "", 5: "", 6: "just words < here", 7: "deep text"}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = wrappers.extract(pages).collect()
    assert len(got) == len(rows) and {r.page_id: r.text for r in got} == want
    wrapper = {r.host: r.wrapper for r in wrappers.infer(pages).collect()}["a.example"]
    assert "(<div.ad> # </>)?" in wrapper and "(<aside> # </>)?" in wrapper


def page_contents(spark, bodies, url="https://one.example/{}"):
    rows = [(i, url and url.format(i), f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    return [r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).sort("page_id").collect()]


def test_pages_without_the_mark_of_their_host_keep_their_text(spark):
    bodies = ["<article><p>new post</p></article><p>by me</p>", "<div class=post><p>old post</p></div>"]
    assert page_contents(spark, bodies) == page_contents(spark, bodies, None) == ["new post", "old post"]


def test_elements_around_the_article_are_not_aside(spark):
    ads = "<div class=widget>Buy</div><nav>Home and more</nav>"
    bodies = [f"<div class='content has-sidebar'>{ads}<article><p>story {i} is told</p></article></div>" for i in range(2)]
    bodies += [f"<form action=/>{ads}<div><p>letter {i} is here</p></div></form>" for i in range(2)]
    assert page_contents(spark, bodies) == ["story 0 is told", "story 1 is told", "letter 0 is here", "letter 1 is here"]


def test_text_of_the_template_is_left_out(spark):
    bodies = [f"<div>We ship to all towns</div><p>Read the rules</p><p>story {i}</p><p>end {i}</p>" for i in range(3)]
    assert page_contents(spark, bodies) == [f"story {i}\n\nend {i}" for i in range(3)]
    copies = ["<p>the same story</p><div class=ad>one</div>", "<p>the same story</p><div class=ad>two</div>"]
    assert page_contents(spark, copies) == ["the same story"] * 2


def test_headings_that_all_articles_share_stay(spark):
    bodies = [f"<nav>Home</nav><article><h2>Ingredients</h2><p>flour {i}</p><h2>Method</h2><p>stir {i}</p></article>" for i in range(3)]
    assert page_contents(spark, bodies) == [f"Ingredients\n\nflour {i}\n\nMethod\n\nstir {i}" for i in range(3)]


def test_quotes_enclose_values_only_after_an_equals_sign(spark):
    bodies = ["<article><p>see <a href=/it's>this one</a></p><p>it's here</p></article>", "<article><p title=\"5\" tall\">high</p></article>",
              "<article><p title=\"a > b\">more</p><p title='x>y' class=q>less</p></article>"]
    assert page_contents(spark, bodies) == ["see this one\n\nit's here", "high", "more\n\nless"]


def test_pieces_match_the_library_and_decode(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        proto = file.read()
    rng = random.Random(6)
    texts = [None, "", " ", "  two  spaces ", "tabs\tand\nlines\r\n", "😀 中文 é\x00", "a" * 3000, say(rng, 3000)]
    texts += ["".join(rng.choice("abc dé  .,ing the") for _ in range(80)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = pieces.encode(docs, proto)
    library = sentencepiece.SentencePieceProcessor(model_proto=proto)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in pieces.decode(encoded, proto).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_piece_ids_tell_whether_texts_come_back(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [None, "", " two  spaces é 😀", "a mark ▁ of its own"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.piece_ids(spark, str(tmp_path)).collect()
    assert {r.doc_id: (len(r.ids) > 0, r.unchanged) for r in got} == {0: (False, True), 1: (False, True), 2: (True, True), 3: (True, False)}


def test_quality_model_on_held_out_rows():
    rng = random.Random(8)
    good = [say(rng, 60) for _ in range(150)]
    bad = [" | ".join(say(rng, 1) for _ in range(40)) for _ in range(40)] + [" ".join([say(rng, 1)] * 50) for _ in range(40)]
    rows = [(t, 1) for t in good] + [(t, 0) for t in bad]
    rng.shuffle(rows)
    model = quality.fit([t for t, _ in rows[:150]], np.array([y for _, y in rows[:150]]))
    score = quality.probability(np.array([model.margin(t) for t, _ in rows[150:]]), model.slope, model.offset)
    assert ((score >= 0.5) == [y == 1 for _, y in rows[150:]]).mean() >= 0.95
    assert 0 < quality.fit(["a"], np.array([1])).offset and quality.fit([], np.array([], int)).weights == {}


def toxic_rows(rng, n):
    rows = []
    for i in range(n):
        words = say(rng, 40).split()
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(INSULTS) + rng.choice(["", "s", "a", "!"])
        rows.append((" ".join(words), int(i % 4 == 0)))
    rng.shuffle(rows)
    return rows


def test_toxicity_model_sees_through_inserted_characters():
    rng = random.Random(9)
    rows = toxic_rows(rng, 400)
    model = toxicity.fit([t for t, _ in rows], np.array([y for _, y in rows]))
    score = lambda texts: toxicity.probability(toxicity.worst(model, texts, Memory()), model.slope, model.offset)
    fresh = toxic_rows(rng, 200)
    assert ((score([t for t, _ in fresh]) >= 0.5) == [y == 1 for _, y in fresh]).mean() >= 0.97
    assert (score(["ba grum.bok lo", "ba snarffel lo", "ba p l o n k a r d lo", "lo " + "x" * 60]) >= 0.5).tolist() == [True, True, True, False]
    assert (score(["", "ba lo mi"]) < 0.5).all()


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(10)
    rows = toxic_rows(rng, 200)
    docs = [(i, t, "en", "s", len(t)) for i, (t, _) in enumerate(rows)]
    docs += [(500, docs[0][1], "en", "s", 9), (501, None, None, None, None), (502, "", "en", "s", 0),
             (503, say(rng, 50) + " password=abcdefgh12", "en", "s", 1), (None, say(rng, 50), "en", "s", 1)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, y) for i, (_, y) in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    current = spark.read.parquet(f"{tmp_path}/documents.parquet")
    clean = {i for i, (_, y) in enumerate(rows) if not y} | {501, 503, None}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, current = current, stage(spark, current, str(tmp_path)).checkpoint()
        assert current.schema.names == before.schema.names
        ids = {r.doc_id for r in current.collect()}
        assert clean <= ids | {501}, name
    texts = {r.doc_id: r.text for r in current.collect()}
    assert len(set(texts) & {501, 502}) == 1 and 500 not in texts
    assert "abcdefgh12" not in texts[503] and "[secret]" in texts[503]
    assert len(set(texts) & {i for i, (_, y) in enumerate(rows) if y}) <= 2
    assert corpus_pipeline.run(spark, str(tmp_path)).agg({"length": "sum"}).first()[0] > 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeats.repeated_bytes(docs).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert wrappers.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_fitting_words_holds_few_vectors_at_once():
    rng = random.Random(8)
    plain = list({"".join(rng.choices("abcdefghijklmnop", k=20)) for _ in range(3000)})
    tracemalloc.start()
    try:
        toxicity.fit_words(INSULTS, plain, landmarks=10)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 15_000_000
