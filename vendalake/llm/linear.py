"""Linear hinge-loss models fitted by dual coordinate descent on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_svm(
    rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int,
    cost: np.ndarray | float = 1.0, rounds: int = 20, seed: int = 1,
) -> np.ndarray:
    """Weights of an L1-loss support vector machine over sparse rows ``(indexes, values)``.

    Each step solves one row's dual variable exactly and updates the weights. Rows
    at a bound whose gradient keeps them there are skipped. Stops when a round
    changes no variable by more than a thousandth.
    """
    weights = np.zeros(size)
    cost = np.broadcast_to(np.asarray(cost, float), len(rows))
    alpha = np.zeros(len(rows))
    norms = [float(v @ v) for _, v in rows]
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            if not norms[i]:
                continue
            index, values = rows[i]
            gradient = signs[i] * (weights[index] @ values) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                weights[index] += (new - alpha[i]) * signs[i] * values
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of ``1 / (1 + exp(-(a * margin + b)))`` by Newton steps.

    Labels are smoothed towards the middle by their counts, so that separable
    data give finite values. The slope is never negative.
    """
    positive, negative = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    a, b = 1.0, 0.0
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        w = p * (1 - p) + 1e-9
        g = np.array([((p - target) * margins).sum() + 1e-3 * a, (p - target).sum()])
        h = np.array([[(w * margins**2).sum() + 1e-3, (w * margins).sum()], [(w * margins).sum(), w.sum()]])
        step = np.linalg.solve(h + 1e-9 * np.eye(2), g)
        scale = min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        a, b = a - scale * step[0], b - scale * step[1]
        if np.abs(step).max() < 1e-6:
            break
    return max(float(a), 1e-3), float(b)


def probability(margins: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
