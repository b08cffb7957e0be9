"""Quality rules as a cascade that stops at the first rule a text fails."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.llm.corpus import SPACES, let

#: Rows on which costs and rejections are estimated; they only set the order of the rules.
SAMPLE_ROWS = 2_000
#: Words in a window that counts as repeated when it is found again.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A condition over the text columns below under which a text is rejected."""

    name: str
    fails: str


#: Thresholds for prose; each one needs an amount of noise that running text does not reach.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines > 0 AND 2 * n_dup_lines > size(filter(split(body, '\\n'), l -> l RLIKE '[^ \\t-\\r]'))"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("repeated_word", "5 * size(filter(zip_with(words, slice(words, 2, size(words)), (a, b) -> a = b), same -> same)) > n_words"),
)


def _repeat_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text.

    Window hashes are built from word hashes by doubling. Only a text with an equal
    pair of them sorts its windows, finds the equal neighbours and adds up what they
    cover, so the work stays near linear in the number of words.
    """

    def doubled(hashes: Column, step: int) -> Column:
        # Pairs the hash at i with that at i + step; the ends without a partner are cut off.
        left = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - step, F.lit(0)))
        right = F.slice(hashes, F.lit(step + 1), F.greatest(F.size(hashes) - step, F.lit(0)))
        return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            # A window counts if its neighbour before or after has the same hash.
            same = F.transform(s, lambda w, k: F.struct(
                w["i"].alias("i"),
                ((k > 0) & (w["h"] == F.get(s, k - 1)["h"]) | (w["h"] == F.get(s, k + 1)["h"])).alias("same"),
            ))
            return F.array_sort(F.transform(F.filter(same, lambda w: w["same"]), lambda w: w["i"]))

        def added(at: Column) -> Column:
            return F.aggregate(
                at, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                lambda t, i: F.struct((i + WINDOW).alias("end"), (t["n"] + i + WINDOW - F.greatest(t["end"], i)).alias("n")),
                lambda t: t["n"],
            )

        return let(let(placed, repeated), added)

    def windows(hashes: Column) -> Column:
        return let(doubled(hashes, 1), lambda two: let(doubled(two, 2), lambda four: doubled(four, 4)))

    return let(
        let(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)),
    )


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts the rules read: ``body``, ``words`` and five numbers."""
    body = docs.withColumn("body", F.coalesce("text", F.lit("")))
    trimmed = F.btrim("body", F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split("body", "\n"), lambda l: l.rlike("[^ \\t-\\r]"))
    return (
        body.withColumn("words", words)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", (F.length("body") - F.length(F.regexp_replace("body", "[#*$%&|<>]+", ""))).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long"))
        .withColumn("n_repeat_words", _repeat_words(F.col("words")).cast("long"))
    )


def ordered(docs: DataFrame, rules: tuple[Rule, ...] = RULES, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejections per second on a sample, the most effective first.

    A verdict does not depend on this order, only the work until it is known does.
    """
    sample = docs.limit(rows).persist()
    try:
        total = sample.count()
        timed = []
        for rule in rules:
            began = time.perf_counter()
            rejected = measured(sample).filter(rule.fails).count()
            timed.append((-(rejected + 1) / (total + 1) / (time.perf_counter() - began), rule))
    finally:
        sample.unpersist()
    return [rule for _, rule in sorted(timed, key=lambda x: x[0])]


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and the name of a rule that each text fails (``failed``, NULL if it passes all; of several, any one).

    Rules are tried in the order of :func:`ordered`; a text that fails one is not
    tested by the rest. Null and empty texts have no words and fail the first count
    rule that they meet. Every row is judged by itself, so repeated rows, repeated
    ids and null ids need no care.
    """
    chain = F.lit(None).cast("string")
    for rule in reversed(ordered(docs.select("text"), rules)):
        chain = F.when(F.expr(rule.fails), F.lit(rule.name)).otherwise(chain)
    return measured(docs.select("doc_id", "text")).withColumn("failed", chain).drop("text", "body", "words")
