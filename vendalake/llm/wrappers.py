"""Main text of web pages through wrappers inferred per host.

A page is read as a stream of tags and text. The streams of a host are aligned one
after the other into a wrapper, an expression without alternatives: what only some
pages have becomes optional, neighbours of the same kind become a repeated group,
and text becomes a slot. Every page text falls into a slot of its host's wrapper.
Which slots hold the article is decided per host, once for pages that mark their
article and once for those that do not. Text that a slot has on all pages belongs
to the template and is left out, except within marked articles.
"""

from __future__ import annotations

import hashlib
import html as markup
import json
import re
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.llm.corpus import stored

#: Elements deeper than this count as part of the element at this depth.
DEPTH = 60
#: A host's distinct page forms are first aligned in so many parts, then the parts.
PARTS = 16

#: What a tag holds up to its end. Quotes enclose a value only right after the equals sign.
_ATTRIBUTES = r"""(?>=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?|[^>=])*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
    rf"|<(script|style|noscript|template|textarea|svg|iframe)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*)({_ATTRIBUTES})>|[^<]+|<",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
#: Elements that end when one of these begins beside them.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p"
             " pre section table ul".split()),
}
#: Elements and words of class, id or role that mark what is not the article.
ASIDE_TAGS = frozenset("head title nav footer aside form button select menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice notices popup"
    " promo related search share sharing sidebar social sponsor sponsored subscribe widget".split()
)


def label(tag: str, attributes: str) -> str:
    """Tag with the words of its class, id and role; numbers do not count."""
    words = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes))
    return ".".join([tag, *re.findall(r"[a-z]+", words.lower())])


def blocks(html: str) -> list[tuple[str, str, int]]:
    """``(path, text, linked)`` of every text block: white space in it is one space, ``linked`` counts link characters."""
    found: list[tuple[str, str, int]] = []
    open_: list[tuple[str, str]] = []
    words: list[str] = []
    linked = link = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(markup.unescape("".join(words)).split())
        if text:
            found.append(("/".join(name for _, name in open_[:DEPTH]), text, min(linked, len(text))))
        words.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        tag = (token[3] or "").lower()
        if not tag:
            if token[0][:2] not in ("<!", "<?") and not token[1]:
                words.append(token[0])
                linked += len(token[0]) * bool(link)
            continue
        if tag in INLINE:
            if tag == "a":
                link = 0 if token[2] else 1
            elif tag in ("br", "img", "wbr"):
                words.append(" ")
            continue
        finish()
        if tag in VOID:
            continue
        if token[2]:
            if any(t == tag for t, _ in open_):
                while open_.pop()[0] != tag:
                    pass
        else:
            while open_ and tag in ENDS.get(open_[-1][0], ()):
                open_.pop()
            open_.append((tag, label(tag, token[4])))
        link = 0
    finish()
    return found


def page_form(parts: list[tuple[str, str, int]]) -> list:
    """A page's blocks as nested ``[label, optional, repeated, children]``, repeats joined."""
    root = ["", 0, 0, []]
    trail: list[tuple[str, list]] = []
    for path, _, _ in parts:
        names = [*path.split("/"), "#"]
        same = 0
        while same < min(len(trail), len(names) - 1) and trail[same][0] == names[same]:
            same += 1
        del trail[same:]
        at = trail[-1][1] if trail else root
        for name in names[same:]:
            node = [name, 0, 0, []]
            at[3].append(node)
            trail.append((name, node))
            at = node
        trail.pop()
    return repeated(root)


def merged(a: list, b: list, again: bool = False) -> list:
    """Two occurrences of one element as one; ``again`` if they stand in the same page."""
    return [a[0], a[1] | b[1], a[2] | b[2] | again, aligned(a[3], b[3])]


def aligned(xs: list, ys: list) -> list:
    """Align two lists of children: equal labels merge in order, the others become optional."""
    if [x[0] for x in xs] == [y[0] for y in ys]:
        return [merged(x, y) for x, y in zip(xs, ys)]
    out: list = []
    match = SequenceMatcher(None, [x[0] for x in xs], [y[0] for y in ys], autojunk=False)
    for kind, a, b, c, d in match.get_opcodes():
        if kind == "equal":
            out += [merged(x, y) for x, y in zip(xs[a:b], ys[c:d])]
        else:
            out += [[n[0], 1, *n[2:]] for n in [*xs[a:b], *ys[c:d]]]
    return joined(out)


def joined(nodes: list) -> list:
    """Join runs of one to three kinds of children that follow themselves into a repeated group."""
    for width in (1, 2, 3):
        out: list = []
        for node in nodes:
            out.append(node)
            if len(out) >= 2 * width and [n[0] for n in out[-width:]] == [n[0] for n in out[-2 * width:-width]]:
                last = out[-width:]
                del out[-width:]
                out[-width:] = [merged(x, y, True) for x, y in zip(out[-width:], last)]
        nodes = out
    return nodes


def repeated(node: list) -> list:
    return [*node[:3], joined([repeated(c) for c in node[3]])]


def expression(node: list) -> str:
    """A wrapper as text: ``( )?`` is optional, ``( )+`` repeated, ``#`` a text slot."""
    inner = " ".join(expression(c) for c in node[3])
    out = f"<{node[0]}> {inner} </>" if node[3] and node[0] else node[0] or inner
    sign = "*" if node[1] and node[2] else "?" if node[1] else "+" if node[2] else ""
    return f"({out}){sign}" if sign else out


def marked(path: tuple[str, ...]) -> bool:
    return any(set(name.split(".")) & {"article", "main"} for name in path)


def beside(path: tuple[str, ...], around: frozenset = frozenset()) -> bool:
    """Whether an element for menus, notices, forms and the like, or a page header, is on the path.

    Elements in ``around`` do not count, given as paths.
    """
    for i, name in enumerate(path):
        tag, *words = name.split(".")
        if path[:i + 1] in around:
            continue
        if tag in ASIDE_TAGS or tag not in ("html", "body", "article", "main") and ASIDE_WORDS & set(words):
            return True
        if tag == "header" and not marked(path[:i]):
            return True
    return False


def surrounding(slots: dict[str, list]) -> frozenset:
    """Forms and elements named like an aside that are around the article of a page.

    They hold most of its unlinked text, or more text in marked articles than there is outside of all asides.
    """
    total = outside = 0
    held: dict[tuple[str, ...], list[int]] = {}
    for path, (n, linked, *_) in slots.items():
        names = tuple(path.split("/"))
        own = n - linked
        if not beside(names):
            outside += own
        elif any(name.split(".")[0] in ASIDE_TAGS - {"form"} for name in names):
            continue
        else:
            for i, name in enumerate(names):
                if beside((name,)) and name.split(".")[0] != "header":
                    seen = held.setdefault(names[:i + 1], [0, 0])
                    seen[0] += own
                    seen[1] += own * marked(names[i:])
        total += own
    return frozenset(p for p, (own, inside) in held.items() if 2 * own > total or inside > outside)


def digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def page_slots(parts: list[tuple[str, str, int]]) -> dict[str, list]:
    """``[characters, linked, aside, texts, pages]`` of every slot of a page, by path.

    ``aside`` is 1 or -1, ``texts`` has the digests of the slot's texts and ``pages`` that of the page's text.
    """
    slots: dict[str, list] = {}
    for path, text, linked in parts:
        seen = slots.setdefault(path, [0, 0])
        seen[0] += len(text)
        seen[1] += linked
    around = surrounding(slots)
    page = digest("\n".join(text for _, text, _ in parts))
    for path, seen in slots.items():
        seen += [1 if beside(tuple(path.split("/")), around) else -1, [], [page]]
    for path, text, _ in parts:
        slots[path][3].append(digest(text))
    return slots


def add_slots(slots: dict[str, list], more: dict[str, list]) -> dict[str, list]:
    """``slots`` with those of other pages added: texts that all pages have stay, and two different pages."""
    for path, new in more.items():
        if old := slots.get(path):
            texts, pages = sorted({*old[3]} & {*new[3]}), sorted({*old[4], *new[4]})[:2]
            new = [old[0] + new[0], old[1] + new[1], old[2] + new[2], texts, pages]
        slots[path] = new
    return slots


def article_slots(slots: dict[str, list]) -> list[dict[str, list[str]]]:
    """Paths, each with the digests of its template texts, that hold the article: those inside marked articles, and the others that are not mostly links.

    The second are for pages that have no text in the first. Slots that are aside on most pages are in neither.
    Inside a marked article nothing is template: headings may be the same in all of them.
    """
    left = [(p, n) for p, n in sorted(slots.items()) if n[2] < 0]
    inside = [p for p, _ in left if marked(tuple(p.split("/")))]
    others = [p for p, n in left if p not in {*inside} and 2 * n[1] <= n[0]]
    return [{p: [] for p in inside}, {p: slots[p][3] if len(slots[p][4]) > 1 else [] for p in others}]


def article_text(parts: list[tuple[str, str, int]], choices: list) -> str:
    """Text of a page in the first choice of slots that holds any besides the template's.

    A page without such text, like one of several copies of an article, keeps what the template has too.
    """
    held = [[(text, slots[path]) for path, text, _ in parts if path in slots] for slots in choices]
    own = [[text for text, fixed in found if not fixed or digest(text) not in fixed] for found in held]
    return "\n\n".join(next(filter(None, [*own, *([text for text, _ in found] for found in held)]), []))


def host(url):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def infer(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (its expression) and ``slots`` (JSON of :func:`article_slots`), from all pages.

    Pages of a host that have the same form are joined before the shuffle and again
    after it, so a host with many pages aligns only its distinct forms, in parts.
    """

    def forms(batches):
        for batch in batches:
            seen: dict = {}
            for name, html in zip(batch["host"], batch["html"]):
                parts = blocks(html or "")
                form, slots = page_form(parts), page_slots(parts)
                key = (name, expression(form))
                seen[key] = [merged(seen[key][0], form), add_slots(seen[key][1], slots)] if key in seen else [form, slots]
            yield pd.DataFrame(
                [(h, hash_part(e), e, json.dumps(f)) for (h, e), f in seen.items()],
                columns=["host", "part", "expression", "form"],
            )

    def folded(group: pd.DataFrame) -> pd.DataFrame:
        wrapper, slots = None, {}
        for form in group.sort_values(["expression", "form"])["form"]:
            form, more = json.loads(form)
            wrapper, slots = merged(wrapper, form) if wrapper else form, add_slots(slots, more)
        row = (group["host"].iloc[0], expression(wrapper), json.dumps([wrapper, slots]), json.dumps(article_slots(slots)))
        return pd.DataFrame([row], columns=["host", "expression", "form", "slots"])

    schema = "host string, expression string, form string, slots string"
    each = pages.select(host("url").alias("host"), "html").mapInPandas(forms, "host string, part int, expression string, form string")
    parts = each.groupBy("host", "part").applyInPandas(folded, schema)
    return parts.groupBy("host").applyInPandas(folded, schema).select("host", F.col("expression").alias("wrapper"), "slots")


def hash_part(text: str) -> int:
    return sum(text.encode()) % PARTS


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, its blocks joined by an empty line.

    A null or empty page has an empty text. Pages without a URL share a wrapper.
    Repeated rows come back as often as they are there.
    """

    @F.pandas_udf("string")
    def article(html: pd.Series, slots: pd.Series) -> pd.Series:
        known = {s: json.loads(s) for s in slots.dropna().unique()}
        return pd.Series([article_text(blocks(h or ""), known.get(s, [])) for h, s in zip(html, slots)], dtype=object)

    # Written first, so that the join knows their size and moves no page where they are few.
    known = stored(infer(pages).select(F.col("host").alias("_host"), F.col("slots").alias("_slots")), "host-wrappers")
    read = pages.select("page_id", "url", "html", host("url").alias("_host"))
    return read.join(known, "_host", "left").select("page_id", "url", article("html", "_slots").alias("text"))
