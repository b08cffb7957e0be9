"""Corpus jobs over the tables of a warehouse folder, as ``fn(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.llm import (
    divergence, fill_in_middle, packing, pieces, quality, repeats, rules, secrets, simhash, token_counts, toxicity, vectors, wrappers,
)
from vendalake.llm.corpus import table
from vendalake.session import fresh_dir


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packing_tokenizer() -> str:
    """Definition of the tokenizer whose ids are packed."""
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, distance=2)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document, through a ledger of its own."""
    found = secrets.scan(table(spark, tables_dir, "documents"), fresh_dir(spark, "secret-ledger"))
    return secrets.digest(found)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = rules.judge(table(spark, tables_dir, "documents"))
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.col("failed").isNull().alias("kept"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 2,048."""
    return packing.pack(table(spark, tables_dir, "documents"), packing_tokenizer())


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and how much of it fits into 1,024 of them."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), packing_tokenizer(), limit=1024)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the word use of every source differs from the other sources of its language."""
    return divergence.audit(table(spark, tables_dir, "documents"))


def middle_last_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the result and of the restored text."""
    made = fill_in_middle.transform(table(spark, tables_dir, "documents"), seed=7)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        proto = file.read()
    return pieces.encode_and_check(table(spark, tables_dir, "documents"), proto)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside a held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = table(spark, tables_dir, "documents")
    sample = quality.training_sample(docs, table(spark, tables_dir, "labels"), "quality", held_out, quality.TRAINING_ROWS)
    model = quality.fit(sample["text"].tolist(), sample["label"].to_numpy())
    return _scored(quality.score(docs, model), held_out)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """The toxicity model fitted on the labels of a warehouse folder."""
    sample = quality.training_sample(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), "toxic", toxic_held_out(), toxicity.TRAINING_ROWS
    )
    return toxicity.fit(sample["text"].tolist(), sample["label"].to_numpy())


def toxic_held_out() -> Column:
    """The fifth of all documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from labels outside a held-out fifth."""
    scores = toxicity.score(table(spark, tables_dir, "documents").select("doc_id", "text"), toxicity_model(spark, tables_dir))
    return _scored(scores, toxic_held_out())


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extract(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return vectors.near_duplicates(table(spark, tables_dir, "embeddings"), similarity=0.95)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when passages of earlier documents are removed."""
    return repeats.repeated_bytes(table(spark, tables_dir, "documents"))
