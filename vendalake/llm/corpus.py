"""Shared helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from weakref import WeakKeyDictionary

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.session import fresh_dir
from vendalake.sources import fs
from vendalake.sources.tables import table_path

#: White space as every word rule here sees it: space and the ASCII controls 9 to 13.
SPACES = " \t\n\x0b\f\r"


_written: WeakKeyDictionary = WeakKeyDictionary()


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A corpus table (``documents``, ``labels``, ``pages``, ``embeddings``) of a warehouse folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    Cuts lineage like a checkpoint, keeps columns compressed, and lets Spark
    drop the shuffle files of the finished step, which a long job would
    otherwise hold until its end.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    result = spark.read.schema(df.schema).parquet(path)
    _written[result] = fs.claim(path)
    return result


def discard(*steps: DataFrame) -> None:
    """Remove the files of :func:`stored` steps that nothing reads any more."""
    for df in steps:
        fs.remove_owned(df.sparkSession, _written.pop(df))


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


class Memory(dict):
    """Results by word that a Python worker keeps, all forgotten before the words take more than ``limit`` bytes or so.

    An entry counts as its characters and 100 bytes more.
    """

    def __init__(self, limit: int = 60_000_000):
        super().__init__()
        self.limit, self.held = limit, 0

    def missing(self, words: set[str]) -> list[str]:
        """Those of ``words`` whose results the caller has to add now."""
        new = words.difference(self)
        size = sum(map(len, new)) + 100 * len(new)
        if self and self.held + size > self.limit:
            self.forget()
            return self.missing(words)
        self.held += size
        return list(new)

    def forget(self) -> None:
        self.clear()
        self.held = 0


def slices(texts: Iterable[str | None], most: int = 1 << 21) -> Iterator[list[str]]:
    """The texts in order (null: empty), in lists of about ``most`` characters, so that no step holds a whole batch."""
    part, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        part.append(text)
        size += len(text) + 100
        if size > most:
            yield part
            part, size = [], 0
    if part:
        yield part


def texts(batches: Iterator[pd.DataFrame], column: str = "text") -> Iterator[tuple[pd.DataFrame, list[str]]]:
    """Each pandas batch with its texts as strings (null: empty)."""
    for batch in batches:
        yield batch, [x if isinstance(x, str) else "" for x in batch[column]]


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is not among ``rejected``; rows with a NULL key stay."""
    return docs.join(rejected.select(F.col(key).alias("_rejected")), F.col(key) == F.col("_rejected"), "left_anti")
