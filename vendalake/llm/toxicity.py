"""Toxicity classifier: a subsequence-kernel support vector machine with Nystroem landmarks.

A word is described by its gapped four-letter subsequences, each weighted by how
far its letters lie apart, so ``idiot``, ``id.iot`` and ``idioot`` stay close. The
model is linear in the kernel values between a word and the landmarks; for scoring
it is folded into one table over such subsequences. A text scores as its worst word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.llm.corpus import Memory, slices
from vendalake.llm.linear import fit_sigmoid, fit_svm, probability

#: Labelled rows that one fit reads at most.
TRAINING_ROWS = 4_000
LANDMARKS = 300
#: A word of so many toxic texts that no other text has is taken for an insult.
TELLING = 3
#: Part of the clean texts left out of fitting that may score one half or more.
FALSE_ALARMS = 0.005
#: Words whose subsequences are held at once while fitting, and bytes of word scores that are kept.
SLICE, KNOWN = 500, 10_000_000
#: Weight lost with each character between the letters of a subsequence.
DECAY = 0.5
#: Characters that a subsequence may skip in all.
SKIPPED = 2
#: A word longer than this is scored in overlapping parts of this length.
PART = 24
#: Letters are folded to this many codes; 0 pads.
CODES = 64
#: Places of the weight table, which subsequences share by their hash.
TABLE = 1 << 19

_SPELLED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")
_GAPS = [g for g in product(range(1, SKIPPED + 2), repeat=3) if sum(g) <= SKIPPED + 3]


def words(text: str) -> set[str]:
    """Distinct lower-cased words; letters spelled one by one are joined, long words come in overlapping parts."""
    text = text.lower()
    if _SPELLED.search(text):
        text += " " + " ".join(m[0].replace(" ", "") for m in _SPELLED.finditer(text))
    found = set(text.split())
    long = [w for w in found if len(w) > PART]
    for w in long:
        found.discard(w)
        found.update(w[i:i + PART] for i in range(0, len(w) - PART // 2, PART // 2))
    return found


def codes(names: list[str]) -> np.ndarray:
    """One row of letter codes per word: a sign for its start, then a to z by place, any other character by its number."""
    points = np.zeros((len(names), PART), np.int64)
    if names:
        flat = np.array(names, f"<U{PART}").view("<u4").reshape(len(names), -1)
        points[:, :flat.shape[1]] = flat
    letter = (points >= 97) & (points <= 122)
    folded = np.where(points == 0, 0, np.where(letter, points - 96, 27 + points % (CODES - 29)))
    ended = np.hstack([np.full((len(names), 1), CODES - 1), folded, np.zeros((len(names), 1), np.int64)])
    ended[np.arange(len(names)), (ended > 0).sum(1)] = CODES - 2
    return ended


def subsequences(letters: np.ndarray):
    """For every way to skip characters: the place in the table per word and letter, and its weight (0 beyond the end)."""
    width = letters.shape[1]
    for a, b, c in _GAPS:
        n = width - a - b - c
        last = letters[:, a + b + c:]
        code = ((letters[:, :n] * CODES + letters[:, a:a + n]) * CODES + letters[:, a + b:a + b + n]) * CODES + last
        yield (code * 0x9E3779B1 >> 12) % TABLE, np.where(last > 0, DECAY ** (a + b + c - 3), 0.0)


def features(names: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sparse vectors of gapped subsequences, scaled by the weight that the word spends on all of them."""
    pairs = list(subsequences(codes(names)))
    if not names:
        return []
    index = np.concatenate([i for i, _ in pairs], axis=1)
    value = np.concatenate([np.broadcast_to(v, i.shape) for i, v in pairs], axis=1)
    out = []
    for i, v in zip(index, value):
        distinct, place = np.unique(i[v > 0], return_inverse=True)
        sums = np.bincount(place, v[v > 0], len(distinct)) if len(distinct) else np.zeros(0)
        out.append((distinct, sums / max(np.sqrt(v @ v), 1e-9)))
    return out


@dataclass(frozen=True)
class Model:
    """Table of subsequence weights, constant part, and the sigmoid over a text's worst margin."""

    table: np.ndarray
    constant: float
    slope: float
    offset: float

    def margins(self, names: list[str]) -> np.ndarray:
        """Score of each word: the kernel expansion, divided by the word's own length."""
        out = np.full(len(names), self.constant)
        for at in range(0, len(names), 5_000):
            part = names[at:at + 5_000]
            total, squares = np.zeros(len(part)), np.zeros(len(part))
            for index, weight in subsequences(codes(part)):
                total += (self.table[index] * weight).sum(1)
                squares += (weight * weight).sum(1)
            out[at:at + 5_000] += total / np.sqrt(np.maximum(squares, 1e-9))
        return out


def worst(model: Model, texts: Iterable[str | None], known: Memory) -> np.ndarray:
    """Highest word margin of each text, new words scored together; a text without words gets the constant part."""
    out = []
    for part in slices(texts, 1 << 19):
        found = [words(t) for t in part]
        new = known.missing(set().union(*found))
        known.update(zip(new, model.margins(new).tolist()))
        out += [max(map(known.__getitem__, w), default=model.constant) for w in found]
    return np.array(out, float)


def kernel(names: list[str], landmarks: list) -> np.ndarray:
    """Kernel values of every word against every landmark; only the vectors of :data:`SLICE` words are held at once."""
    used = np.unique(np.concatenate([index for index, _ in landmarks]))
    place = np.full(TABLE, len(used), np.int32)  # subsequences that no landmark has share a row of zeros
    place[used] = np.arange(len(used))
    dense = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    for j, (index, value) in enumerate(landmarks):
        dense[place[index], j] = value
    out = np.empty((len(names), len(landmarks)))
    for at in range(0, len(names), SLICE):
        for i, (index, value) in enumerate(features(names[at:at + SLICE]), at):
            out[i] = value.astype(np.float32) @ dense[place[index]]
    return out


def fit_words(positive: list[str], negative: list[str], landmarks: int) -> tuple[np.ndarray, float]:
    """Table of subsequence weights and constant part that separate two lists of words."""
    half = landmarks // 2
    names = [*positive[:half], *negative[:half]]
    chosen = features(names)
    values, vectors = np.linalg.eigh(kernel(names, chosen))
    keep = values > 1e-6 * values.max()
    # Nystroem: kernel values become coordinates in which the kernel is a plain product.
    root = vectors[:, keep] / np.sqrt(values[keep])
    points = np.ones((len(positive) + len(negative), root.shape[1] + 1))
    points[:, :-1] = kernel([*positive, *negative], chosen) @ root
    every = np.arange(points.shape[1])
    rows = [(every, p) for p in points]
    signs = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    cost = np.repeat([100.0, 10.0], [len(positive), len(negative)])  # insults are few
    weights = fit_svm(rows, signs, len(every), cost, rounds=30)
    table = np.zeros(TABLE)
    for share, (index, value) in zip(root @ weights[:-1], chosen):
        table[index] += share * value
    return table, float(weights[-1])


def fit(texts: list[str], labels: np.ndarray, landmarks: int = LANDMARKS, rounds: int = 5) -> Model:
    """Find in each toxic text the word that makes it so, and learn to tell such words from all others.

    The first guess is the word most frequent in toxic and absent from other
    texts. Every round fits the words, then takes the worst word of each toxic text
    and adds the words of other texts that come too close. A quarter of the texts
    is left out of this and turns margins into probabilities. Without labels of both
    kinds nothing tells texts apart: all of them score one quarter.
    """
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(TABLE), 0.0, 1.0, float(np.log(1 / 3)))
    learn = np.arange(len(texts)) % 4 != 3
    if len(set(labels[learn].tolist())) < 2:
        learn[:] = True
    one: dict[str, str] = {}  # a word that many texts share is held once
    toxic = (frozenset(one.setdefault(w, w) for w in words(t)) for t, y, k in zip(texts, labels, learn) if y and k)
    bad = [w for w in dict.fromkeys(toxic) if w]  # copies count once
    good = Counter(x for t, y, k in zip(texts, labels, learn) if not y and k for x in words(t))
    rate = Counter(x for w in bad for x in w)
    clue = {x: (n + 0.5) / (good[x] + 0.5) for x, n in rate.items()}
    telling = {x: n for x, n in rate.items() if n >= TELLING and x not in good}
    witness = Counter(max(sorted(w), key=clue.__getitem__) for w in bad)
    others = [x for x, _ in sorted(good.items(), key=lambda x: (-x[1], x[0]))]
    step = max(1, len(others) // 3000)
    negative = dict.fromkeys([*others[:1000], *others[::step]])
    model = None
    for _ in range(rounds):
        positive = [x for x, _ in sorted((witness | Counter(telling)).items(), key=lambda x: (-x[1], x[0])) if x not in good]
        if not positive or not negative:
            break
        table, constant = fit_words(positive, list(negative), landmarks)
        model = Model(table, constant, 1.0, 0.0)
        margin = dict(zip(others, model.margins(others)))
        close = sorted((x for x in others if margin[x] > -0.7 and x not in negative), key=margin.__getitem__)[-3000:]
        negative = dict.fromkeys([*close, *negative])
        known: dict[str, float] = dict(zip(rate, model.margins(list(rate))))
        witness = Counter(max(sorted(w), key=known.__getitem__) for w in bad)
    if model is None:
        share = labels.mean()
        return Model(np.zeros(TABLE), 0.0, 1.0, float(np.log(share / (1 - share))))
    left = ~learn if len(set(labels[~learn].tolist())) == 2 else learn
    margins = worst(model, [t for t, k in zip(texts, left) if k], Memory(KNOWN))
    slope, offset = fit_sigmoid(margins, labels[left])
    if not labels[left].all():
        offset = min(offset, -slope * float(np.quantile(margins[labels[left] == 0], 1 - FALSE_ALARMS)))
    return Model(model.table, model.constant, slope, offset)


_known: dict[bytes, Memory] = {}


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic; null and empty texts have no word to object to. Repeated rows score alike."""
    name = model.table.tobytes()[:64] + np.array([model.constant, model.slope]).tobytes()

    @F.pandas_udf("double")
    def scored(text: pd.Series) -> pd.Series:
        if name not in _known:
            _known.clear()
        margins = worst(model, text, _known.setdefault(name, Memory()))
        return pd.Series(probability(margins, model.slope, model.offset))

    return docs.select("*", scored("text").alias(column))


def keep_clean(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``least``, judged row by row."""
    kept = score(docs.select(F.struct("*").alias("row"), "text"), model).filter(F.col("score") < least)
    return kept.select("row.*")
