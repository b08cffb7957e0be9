"""Quality classifier: a linear support vector machine over n-gram indicators scaled by naive Bayes."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.llm.linear import fit_sigmoid, fit_svm, probability

#: Labelled rows that one fit reads at most, those with the smallest hash of their id.
TRAINING_ROWS = 5_000
#: Rows of the training sample that an n-gram must be in.
LEAST_ROWS = 3

_TOKEN = re.compile(r"\w+|[^\w\s]+")


def ngrams(text: str) -> set[str]:
    """Distinct one- and two-grams of words and punctuation runs, lower-cased.

    Numbers are written ``0``. A word that repeats the one before is written
    ``<again>``, so that stuttering looks alike whatever the word is.
    """
    found = _TOKEN.findall(text.lower())
    tokens = ["<again>" if a == b else "0" if a.isdigit() else a for a, b in zip(found, [None, *found])]
    return {*tokens, *map(" ".join, zip(tokens, tokens[1:]))}


@dataclass(frozen=True)
class Model:
    """Weight of each n-gram, the constant part, and the sigmoid that turns a margin into a probability."""

    weights: dict[str, float]
    constant: float
    slope: float
    offset: float

    def margin(self, text: str) -> float:
        """Mean weight of the text's known n-grams, scaled by the root of their number."""
        known = [self.weights[g] for g in ngrams(text) & self.weights.keys()]
        return self.constant + (sum(known) / len(known) ** 0.5 if known else 0.0)


def fit(texts: list[str], labels: np.ndarray, cost: float = 1.0) -> Model:
    """Fit on texts labelled 0 or 1; with one class or no rows, its share is every score."""
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2) if len(labels) else 0.5
        return Model({}, 0.0, 1.0, float(np.log(share / (1 - share))))
    single = Counter(g for t in texts for g in ngrams(t) if " " not in g)
    single = {g for g, n in single.items() if n >= LEAST_ROWS}
    # A pair in enough rows has both words in as many, so only such pairs are counted.
    rows_with = Counter(g for t in texts for g in ngrams(t) if single.issuperset(g.split(" ")))
    names = [g for g, n in rows_with.items() if n >= LEAST_ROWS]
    number = {g: i for i, g in enumerate(names)}
    rows = [np.array(sorted(number[g] for g in ngrams(t) & number.keys()), np.int64) for t in texts]
    # Smoothed share of each class's rows that hold the n-gram.
    held = np.ones((2, len(names)))
    for index, label in zip(rows, labels):
        held[label, index] += 1
    held /= np.array([[(labels == 0).sum() + 2], [(labels == 1).sum() + 2]])
    ratio = np.log(held[1] / held[0])
    scaled = [
        (np.append(index, len(names)), np.append(ratio[index] / max(len(index), 1) ** 0.5, 1.0)) for index in rows
    ]
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, (labels == 1).mean(), (labels == 0).mean())
    # Margins of rows left out of a fit calibrate the probability.
    fold = np.arange(len(rows)) % 3
    margins = np.zeros(len(rows))
    for k in range(3):
        part = np.flatnonzero(fold != k)
        w = fit_svm([scaled[i] for i in part], signs[part], len(names) + 1, cost / (2 * share[part]))
        for i in np.flatnonzero(fold == k):
            margins[i] = w[scaled[i][0]] @ scaled[i][1]
    slope, offset = fit_sigmoid(margins, labels)
    w = fit_svm(scaled, signs, len(names) + 1, cost / (2 * share))
    weights = {g: float(x) for g, x in zip(names, w[:-1] * ratio) if x}
    return Model(weights, float(w[-1]), slope, offset)


def training_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int) -> pd.DataFrame:
    """At most ``rows`` labelled texts outside the held-out part, chosen by a hash of their id."""
    marked = labels.filter(~held_out & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The sample is bounded, so its ids can go to every task and no text is shuffled.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return texts.select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "text"]).reset_index(drop=True)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and the probability of label 1 for every row; null and empty texts score the constant part."""

    @F.pandas_udf("double")
    def scored(text: pd.Series) -> pd.Series:
        margins = np.array([model.margin(t or "") for t in text], float)
        return pd.Series(probability(margins, model.slope, model.offset))

    return docs.select("doc_id", scored("text").alias("score"))
