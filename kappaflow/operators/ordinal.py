"""Cumulative link models, which respect the order of the labels, and the class mix that probabilities imply.

``P(label <= k) = 1 / (1 + exp(w.x - t_k))`` with increasing cuts ``t_k``. All models of a job are fitted by Newton's method in
the same passes; a pass brings back sums of the size of the squared number of coefficients.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kappaflow.operators.passes import CLASSES, summed


def _logistic(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def log_likelihood(coefficients: np.ndarray, x: np.ndarray, place: np.ndarray, classes: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Negative log-likelihood of rows with classes ``place`` (from 0), its gradient and curvature; the cuts are the last coefficients."""
    w, cuts = np.split(coefficients, [x.shape[1]])
    edges, z = np.concatenate([[-np.inf], cuts, [np.inf]]), x @ w
    upper, lower = edges[place + 1] - z, edges[place] - z
    # Far out on the right the difference of the complements is exact, not that of the values.
    p = np.where(lower > 0, _logistic(-lower) - _logistic(-upper), _logistic(upper) - _logistic(lower))
    p = np.maximum(p, 1e-300)
    a, b = _logistic(upper) * _logistic(-upper) / p, _logistic(lower) * _logistic(-lower) / p
    by_upper = np.hstack([-x, np.eye(classes, classes - 1)[place]])
    by_lower = np.hstack([-x, np.eye(classes, classes - 1, -1)[place]])
    bend_upper = a * (a - _logistic(-upper) + _logistic(upper))
    bend_lower = b * (b + _logistic(-lower) - _logistic(lower))
    mixed = by_upper.T @ (by_lower * (a * b)[:, None])
    bend = by_upper.T @ (by_upper * bend_upper[:, None]) + by_lower.T @ (by_lower * bend_lower[:, None]) - mixed - mixed.T
    return -np.log(p).sum(), by_lower.T @ b - by_upper.T @ a, bend


def fit_cumulative(rows: DataFrame, means: np.ndarray, deviations: np.ndarray, counts: np.ndarray, penalty: float) -> list:
    """One model for each fold left out: (w, cuts) for vectors as they are, or None where nothing is left to fit.

    ``rows``: (fold, y, x). ``means`` and ``deviations`` (folds, width) standardize the vectors of each model, ``counts`` (folds,
    classes) are its numbers of rows. It minimizes ``penalty`` times the squared coefficients minus the log-likelihood.
    Classes without rows get no probability: their cuts coincide, or lie at infinity.
    """
    folds, width = means.shape
    present = [np.flatnonzero(c) for c in counts]
    place = np.cumsum(counts > 0, axis=1) - 1
    size = width + CLASSES - 1
    used = [width + max(len(c) - 1, 0) for c in present]

    def partial(batches, sent):
        total = np.zeros((folds, 1 + size + size * size))
        for batch in batches:
            fold, label = batch.column("fold").to_numpy(), batch.column("y").to_numpy().astype(int) - 1
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, width)
            for f in range(folds):
                own = fold != f
                if own.any():
                    n = used[f]
                    value, gradient, bend = log_likelihood(sent[f, :n], (x[own] - means[f]) / deviations[f], place[f, label[own]], len(present[f]))
                    total[f, 0] += value
                    total[f, 1:1 + n] += gradient
                    total[f, 1 + size:].reshape(size, size)[:n, :n] += bend
        return total

    ridge = np.append(np.full(width, 2 * penalty), np.zeros(CLASSES - 1))

    def evaluate(c):
        sums = summed(rows, partial, c).reshape(folds, -1)
        return (sums[:, 0] + (ridge * c * c).sum(1) / 2, sums[:, 1:1 + size] + ridge * c,
                sums[:, 1 + size:].reshape(folds, size, size) + np.diag(ridge))

    c = np.zeros((folds, size))
    for f, classes in enumerate(present):
        if len(classes) > 1:
            below = np.cumsum(counts[f, classes])[:-1] / counts[f].sum()
            c[f, width:used[f]] = np.log(below / (1 - below))
    going = np.array([len(classes) > 1 for classes in present])
    if going.any():
        value, gradient, bend = evaluate(c)
    while going.any():
        move = np.zeros_like(c)
        for f in np.flatnonzero(going):
            n = used[f]
            move[f, :n] = np.linalg.solve(bend[f, :n, :n], gradient[f, :n])
            while (np.diff((c - move)[f, width:n]) <= 0).any():
                move[f] /= 2
        going &= np.abs(move).max(1) > 1e-10
        new = evaluate(c - move)
        while (worse := new[0] > value + 1e-11 * np.abs(value)).any():
            move[worse] /= 4
            new = evaluate(c - move)
        c, (value, gradient, bend) = c - move, new

    models = []
    for f, classes in enumerate(present):
        if not len(classes):
            models.append(None)
            continue
        w = c[f, :width] / deviations[f]
        edges = np.concatenate([[-np.inf], c[f, width:used[f]] + w @ means[f], [np.inf]])
        models.append((w.tolist(), edges[place[f, :-1] + 1].tolist()))
    return models


def implied_mix(probabilities: DataFrame, shares: np.ndarray) -> np.ndarray:
    """The class mix under which rows with array column ``p`` are likeliest, if ``shares`` was the mix that ``p`` was learned from.

    It maximizes the sum of ``ln(sum of mix * p / shares)``. Each pass gives the curve around the present mix. With so few
    classes its best point is found by trying every set of classes that may have a share at all. Without rows, ``shares`` stay.
    """
    known = np.flatnonzero(shares)
    rows = probabilities.count()
    if not rows or not len(known):
        return shares

    def partial(batches, mix):
        total = np.zeros(1 + len(known) + len(known) ** 2)
        for batch in batches:
            ratio = batch.column("p").flatten().to_numpy().reshape(batch.num_rows, -1)[:, known] / shares[known]
            density = np.maximum(ratio @ mix, 1e-300)
            scaled = ratio / density[:, None]
            total += np.concatenate([[-np.log(density).sum()], -scaled.sum(0), (scaled.T @ scaled).ravel()])
        return total

    def evaluate(mix):
        """Means over the rows. Adding the sum of the mix makes the best mix add up to 1 by itself."""
        value, gradient, bend = np.split(summed(probabilities, partial, mix) / rows, [1, 1 + len(known)])
        return value[0] + mix.sum(), gradient + 1, bend.reshape(len(known), -1) + 1e-12 * np.eye(len(known))

    mix = shares[known] / shares[known].sum()
    value, gradient, bend = evaluate(mix)
    while True:
        best, move = 0.0, np.zeros(len(known))
        for kept in product([False, True], repeat=len(known)):
            if any(kept):
                kept, point = np.array(kept), np.zeros(len(known))
                point[kept] = np.linalg.solve(bend[np.ix_(kept, kept)], (bend @ mix - gradient)[kept])
                step = point - mix
                if (point >= 0).all() and (change := gradient @ step + step @ bend @ step / 2) < best:
                    best, move = change, step
        while np.abs(move).max() > 1e-10 and (new := evaluate(mix + move))[0] > value + 1e-14:
            move /= 2
        if np.abs(move).max() <= 1e-10:
            break
        mix, (value, gradient, bend) = mix + move, new
    out = np.zeros(len(shares))
    out[known] = mix / mix.sum()
    return out


def class_probabilities(x, model):
    """Array of the class probabilities of vector ``x`` under a struct column ``model`` (w, cuts)."""
    z = F.aggregate(F.zip_with(x, model["w"], lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    below = F.transform(model["cuts"], lambda t: 1 / (1 + F.exp(z - t)))
    return F.zip_with(F.concat(below, F.array(F.lit(1.0))), F.concat(F.array(F.lit(0.0)), below), lambda a, b: a - b)
