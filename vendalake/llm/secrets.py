"""Secret scans over every version of a text, each distinct content scanned once per rule version."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.sources import fs


@dataclass(frozen=True)
class Rule:
    """One kind of secret: a Java pattern and the least length of what it must hold."""

    kind: str
    pattern: str
    least: int
    #: Group of the pattern whose length counts.
    group: int = 0

    @property
    def version(self) -> str:
        return f"{self.pattern} {self.group} {self.least}"


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 1),
    Rule("access", "AKIA[A-Z0-9]+", 16),
    Rule("hex", "[0-9a-f]+", 32),
)

SPANS = "array<struct<start:int,end:int>>"
LEDGER = f"blob string, kind string, version string, spans {SPANS}"


def spans(text: Column, rule: Rule) -> Column:
    """Code-point spans (end exclusive) of a rule's leftmost non-overlapping matches that are long enough.

    The pieces between the matches give their distances; lengths are added up
    along the text.
    """
    none = F.array().cast(SPANS)
    empty = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        measured = F.length(F.regexp_extract(pair["match"], rule.pattern, rule.group))
        hit = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(measured >= rule.least, F.concat(state["found"], hit)).otherwise(state["found"]).alias("found"),
        )

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda p: p["match"].isNotNull())
    return F.when(text.rlike(rule.pattern), F.aggregate(pairs, empty, step, lambda s: s["found"])).otherwise(none)


def _found(docs: DataFrame, ledger: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Scan what the ledger lacks, then return the texts that hold secrets: ``blob`` and a column per kind."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    known = spark.read.schema(LEDGER).parquet(ledger) if fs.exists(spark, ledger) else spark.createDataFrame([], LEDGER)
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    unseen = (
        docs.groupBy(F.sha2(text, 256).alias("blob")).agg(F.min("doc_id").alias("holder"))
        .select("blob", "holder", F.explode(wanted).alias("rule")).select("blob", "holder", "rule.*")
        .join(known.select("blob", "kind", "version"), ["blob", "kind", "version"], "left_anti")
        .groupBy("blob", "holder").agg(F.collect_set("kind").alias("kinds"))
    )
    # Joined on content and id together, so that no content gathers all its copies in one task.
    read = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("address"))
    fresh = read.join(
        unseen.hint("shuffle_hash"),
        (F.col("address") == F.col("blob")) & F.col("doc_id").eqNullSafe(F.col("holder")),
    )
    scanned = F.explode(F.array(*[
        F.struct(
            F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
            F.when(F.array_contains("kinds", r.kind), spans(F.col("text"), r)).alias("spans"),
        ) for r in rules
    ]))
    new = fresh.select("blob", scanned.alias("scanned")).select("blob", "scanned.*").filter("spans IS NOT NULL")
    new.write.mode("append").parquet(ledger)

    current = [(F.col("kind") == r.kind) & (F.col("version") == r.version) for r in rules]
    return (
        spark.read.schema(LEDGER).parquet(ledger).filter(reduce(or_, current) & (F.size("spans") > 0))
        .groupBy("blob").agg(*[F.max(F.when(F.col("kind") == r.kind, F.col("spans"))).alias(r.kind) for r in rules])
        .select("blob", *[F.coalesce(r.kind, F.array().cast(SPANS)).alias(r.kind) for r in rules])
    )


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every row, from a ledger that keeps what has been scanned before.

    Texts are addressed by their SHA-256. Pairs of a text and a rule version that
    the ledger lacks are scanned, once for each distinct text, and appended to
    the ledger, a Parquet folder; another run over old and new versions only scans
    the new ones (a row repeated with its id is scanned as often). Findings then go back to every row that holds the text.

    Returns ``doc_id``, ``blob`` (the address) and one array of spans per rule, named
    by its kind. A null text is empty. Repeated rows, repeated ids and null ids are
    reported row by row.
    """
    addressed = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    return addressed.join(_found(docs.select("doc_id", "text"), ledger, rules), "blob", "left").select(
        "doc_id", "blob", *[F.coalesce(r.kind, F.array().cast(SPANS)).alias(r.kind) for r in rules]
    )


def digest(findings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row the number of findings of each kind and all spans as ``kind:start:end``, in text order."""
    def named(order: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"),
            F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("span"),
        ))

    every = F.array_sort(F.concat(*[named(i, r.kind) for i, r in enumerate(rules)]))
    counts = [F.size(r.kind).cast("long").alias(f"n_{r.kind}") for r in rules]
    joined = F.array_join(F.transform(every, lambda s: s["span"]), ",")
    return findings.select("doc_id", *counts, F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"))


def redact(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark`` and ``n_chars`` counted anew.

    No row is dropped, and texts without secrets stay as they are. Findings that
    overlap are replaced by one mark.
    """
    found = _found(docs.select("doc_id", "text"), ledger, rules).select(
        "blob", F.array_sort(F.concat(*[r.kind for r in rules])).alias("_secrets")
    )

    text = F.col("row.text")

    def replace(state, span):
        ahead = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], ahead, F.lit(mark)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    clean = F.when(F.col("_secrets").isNull(), text).otherwise(F.aggregate("_secrets", start, replace, rest))
    addressed = docs.select(F.struct(*docs.columns).alias("row"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    cleaned = addressed.join(found.hint("shuffle_hash"), "blob", "left").select("row", "_secrets", clean.alias("clean"))
    count = F.when(F.col("_secrets").isNull(), F.col("row.n_chars")).otherwise(F.length("clean")).cast("long")
    new = {"text": F.col("clean"), "n_chars": count}
    return cleaned.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
