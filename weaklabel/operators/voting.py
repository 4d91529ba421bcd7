"""Combining votes: majority vote and a generative label model.

Votes are ``votes array<int>`` with -1 for abstain.  Probabilities are
``probs array<double>`` indexed by class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weaklabel.functions.binding import bound
from weaklabel.functions.hashing import h

TIE_TOLERANCE = 1e-5


def count_of(votes: Column, c: int) -> Column:
    """Number of votes equal to class ``c``."""
    return F.size(F.filter(votes, lambda v: v == F.lit(c)))


def class_counts(votes: Column, cardinality: int = 2) -> Column:
    """``array<int>`` of vote counts per class."""
    return F.array(*[count_of(votes, c) for c in range(cardinality)])


def majority_proba(votes: Column, cardinality: int = 2) -> Column:
    """Equal mass on the classes tied for most votes; uniform when no rule votes."""
    counts = class_counts(votes, cardinality)
    top = F.array_max(counts)
    n_top = F.size(F.filter(counts, lambda x: x == top))
    return F.transform(counts, lambda x: F.when(x == top, F.lit(1.0) / n_top).otherwise(F.lit(0.0)))


def probs_to_preds(probs: Column, policy: str = "abstain", tol: float = TIE_TOLERANCE,
                   seed_key: Column | None = None) -> Column:
    """Hard label from probabilities: the argmax, with ties (within ``tol``) resolved by
    ``policy``: ``abstain`` gives -1, ``first`` the lowest class, ``random`` a class
    chosen by a keyed hash of ``seed_key``."""
    if policy not in ("abstain", "first", "random"):
        raise ValueError(policy)

    def near_top(ps: Column) -> Column:
        return F.filter(F.transform(ps, lambda p, i: F.when(F.array_max(ps) - p <= tol, i)), lambda i: i.isNotNull())

    def label(tied: Column) -> Column:
        tie = F.lit(-1) if policy == "abstain" else tied[0] if policy == "first" else F.element_at(
            tied, (h("tie", seed_key) % F.size(tied) + 1).cast("int"))
        return F.when(F.size(tied) == 1, tied[0]).otherwise(tie).cast("int")

    return bound(bound(probs, near_top), label)


def preds_to_probs(preds: Column, cardinality: int = 2) -> Column:
    """One-hot probabilities of hard labels."""
    return F.transform(F.sequence(F.lit(0), F.lit(cardinality - 1)),
                       lambda c: F.when(c == preds, F.lit(1.0)).otherwise(F.lit(0.0)))


@dataclass
class LabelModel:
    """Fitted label model: ``mu[j, v, y] = P(rule j votes v | class y)`` and class prior."""

    rule_names: list[str]
    mu: np.ndarray  # shape (m, k, k)
    prior: np.ndarray  # shape (k,)

    @property
    def cardinality(self) -> int:
        return len(self.prior)

    def log_weights(self) -> np.ndarray:
        return np.log(np.clip(self.mu, 1e-6, 1.0))

    def proba(self, votes: Column) -> Column:
        """Class posterior ``softmax(log prior + sum_j log mu[j, v_j, :])``; abstentions add
        nothing, so a row without votes gets the prior.  Parameters enter as literals."""
        lw = self.log_weights()
        k = self.cardinality
        scores = []
        for y in range(k):
            s = F.lit(float(np.log(self.prior[y])))
            for j in range(len(self.rule_names)):
                v = votes[j]
                term = F.lit(0.0)
                for c in range(k - 1, -1, -1):
                    term = F.when(v == c, F.lit(float(lw[j, c, y]))).otherwise(term)
                s = s + term
            scores.append(s)
        powers = lambda arr: bound(F.array_max(arr), lambda mx: F.transform(arr, lambda x: F.exp(x - mx)))
        shares = lambda ex: bound(F.aggregate(ex, F.lit(0.0), lambda a, x: a + x), lambda tot: F.transform(ex, lambda x: x / tot))
        return bound(bound(F.array(*scores), powers), shares)

    def to_rows(self) -> list[tuple]:
        k = self.cardinality
        return [(r, int(v), int(y), float(self.mu[j, v, y]), float(self.prior[y]))
                for j, r in enumerate(self.rule_names) for v in range(k) for y in range(k)]


def fit_label_model(moments: np.ndarray, rule_names: Sequence[str], cardinality: int = 2,
                    prior: np.ndarray | None = None, n_steps: int = 5000, lr: float = 0.2,
                    prec_init: float = 0.7, seed: int = 123) -> LabelModel:
    """Estimate ``mu`` from the indicator co-occurrence matrix ``O`` (size m*k square).

    Minimises ``||O - mu P mu^T||^2`` over entries from different rules plus
    ``||mu p - diag(O)||^2`` by gradient descent, starting from precision
    ``prec_init``; then clips, keeps each rule's vote mass per class at most 1,
    and picks the class permutation under which most rules beat chance.  The
    solve size depends only on the number of rules, never on the row count.
    """
    m, k = len(rule_names), cardinality
    d = m * k
    O = np.asarray(moments, dtype=float).reshape(d, d)
    p = np.full(k, 1.0 / k) if prior is None else np.asarray(prior, dtype=float)
    P = np.diag(p)
    mask = np.ones((d, d))
    for j in range(m):
        mask[j * k:(j + 1) * k, j * k:(j + 1) * k] = 0.0
    cov = np.diag(O)
    mu = np.zeros((d, k))
    for j in range(m):
        for v in range(k):
            for y in range(k):
                share = prec_init if v == y else (1 - prec_init) / max(k - 1, 1)
                mu[j * k + v, y] = cov[j * k + v] * share / p[y]
    mu = np.clip(mu, 0.0, 1.0)
    rng = np.random.default_rng(seed)
    mu = np.clip(mu + rng.normal(0, 1e-6, mu.shape), 0.0, 1.0)
    for _ in range(n_steps):
        R = mask * (mu @ P @ mu.T - O)
        r2 = mu @ p - cov
        grad = 4.0 * R @ mu @ P + 2.0 * np.outer(r2, p)
        mu = np.clip(mu - lr * grad, 1e-6, 1.0 - 1e-6)
    mu3 = mu.reshape(m, k, k)
    tot = mu3.sum(axis=1, keepdims=True)
    mu3 = np.where(tot > 1.0, mu3 / np.maximum(tot, 1e-12) * (1 - 1e-6), mu3)
    if k == 2:
        def beats(mm):
            return sum(int(mm[j, 1, 1] > mm[j, 1, 0]) + int(mm[j, 0, 0] > mm[j, 0, 1]) for j in range(m))
        swapped = mu3[:, :, ::-1]
        if beats(swapped) > beats(mu3):
            mu3, p = swapped.copy(), p[::-1].copy()
    return LabelModel(list(rule_names), mu3, p)


def moments_matrix(rows: Sequence, rule_names: Sequence[str], cardinality: int = 2) -> np.ndarray:
    """Arrange collected ``(rule_a, vote_a, rule_b, vote_b, rate)`` rows into O."""
    idx = {(r, c): i for i, (r, c) in enumerate((r, c) for r in rule_names for c in range(cardinality))}
    d = len(idx)
    O = np.zeros((d, d))
    for ra, va, rb, vb, rate in rows:
        O[idx[(ra, va)], idx[(rb, vb)]] = rate
    return O
