"""Toxicity severity by cumulative-link ordinal regression on the words of a text.

A text's score is the sum of the weights of its distinct words and word beginnings. Ordered thresholds
share these weights: the chance that the severity is above grade k is
``logistic(score - threshold_k)``. The sum of these chances is the expected
severity. Grades are 0 (clean), 1 (abusive) and 2 (severely abusive).

Labels only say whether a text is toxic. The grade of a toxic text in training
is taken from how many features it has that toxic texts use far more than clean
ones, which are also the ones that the model weighs: the upper half is severe.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import map_batches

WORD = re.compile(r"[^\W\d_]+")
#: Labelled documents that the model learns from at most.
TRAINING_ROWS = 5_000
#: A feature must occur in so many toxic training documents.
MIN_DOCUMENTS = 5
GRADES = 3
BEGINNINGS = (5, 7)


def features(text: str | None) -> set[str]:
    """The distinct words of a text and their beginnings, marked with a dash, which catch inflected and joined words."""
    words = set(WORD.findall((text or "").lower()))
    for length in BEGINNINGS:
        words |= {w[:length] + "-" for w in words if len(w) > length and w[-1] != "-"}
    return words


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def expected(self, text: str | None) -> float:
        """Expected severity, from 0 to the highest grade."""
        score = sum(map(self.weights.get, features(text) & self.weights.keys()))
        return float(sum(1 / (1 + np.exp(min(500.0, t - score))) for t in self.thresholds))


def typical_features(found: list[set[str]], toxic: list[bool]) -> set[str]:
    """Features of at least :data:`MIN_DOCUMENTS` toxic texts that are ten times as common there as in clean ones."""
    in_toxic, in_clean = Counter(), Counter()
    for own, bad in zip(found, toxic):
        (in_toxic if bad else in_clean).update(own)
    n_toxic, n_clean = max(1, sum(toxic)), max(1, len(toxic) - sum(toxic))
    return {f for f, n in in_toxic.items() if n >= MIN_DOCUMENTS and n / n_toxic > 10 * (in_clean[f] + 0.5) / n_clean}


def severity_grades(found: list[set[str]], toxic: list[bool], typical: set[str]) -> np.ndarray:
    """0 for clean texts, 1 or 2 for toxic ones by their number of typical features."""
    signs = np.array([len(own & typical) for own in found])
    is_toxic = np.array(toxic, dtype=bool)
    middle = np.median(signs[is_toxic]) if is_toxic.any() else 0.0
    return np.where(is_toxic, 1 + (signs > middle), 0)


def fit(words: list[set[str]], toxic: list[bool], steps: int = 1500, penalty: float = 1e-5) -> SeverityModel:
    """Maximise the penalised likelihood by Adam steps."""
    typical = typical_features(words, toxic)
    grades = severity_grades(words, toxic, typical)
    feature = {f: i for i, f in enumerate(sorted(typical))}
    rows, columns = [], []
    for i, found in enumerate(words):
        known = [feature[w] for w in found if w in feature]
        rows += [i] * len(known)
        columns += known
    rows, columns = np.array(rows, dtype=np.int64), np.array(columns, dtype=np.int64)
    n = max(1, len(words))
    # weights and thresholds move together: running means of the gradient and of its square
    values = np.concatenate([np.zeros(len(feature)), np.linspace(1.0, 2.0, GRADES - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, thresholds = values[:len(feature)], values[len(feature):]
        score = np.bincount(rows, weights[columns], minlength=len(words))
        above = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -50, 50)))  # P(grade > k)
        edges = np.hstack([np.ones((len(words), 1)), above, np.zeros((len(words), 1))])
        chance = np.maximum(edges[np.arange(len(words)), grades] - edges[np.arange(len(words)), grades + 1], 1e-12)
        slope = edges * (1 - edges)
        lower, upper = slope[np.arange(len(words)), grades], slope[np.arange(len(words)), grades + 1]
        by_score = (lower - upper) / chance / n
        gradient = np.bincount(columns, by_score[rows], minlength=len(feature)) - penalty * weights
        by_cut = np.array([(np.where(grades == k, upper, 0) - np.where(grades == k + 1, lower, 0)) @ (1 / chance)
                           for k in range(GRADES - 1)]) / n
        uphill = np.concatenate([gradient, by_cut])
        mean, square = 0.9 * mean + 0.1 * uphill, 0.999 * square + 0.001 * uphill ** 2
        values = values + 0.03 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        values[len(feature):].sort()
    weights, thresholds = values[:len(feature)], values[len(feature):]
    strong = {w: float(weights[i]) for w, i in feature.items() if abs(weights[i]) > 1e-3}
    return SeverityModel(strong, tuple(map(float, thresholds)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          rows: int = TRAINING_ROWS) -> SeverityModel:
    """Train on ``rows`` labelled documents at most, chosen by a hash of their id."""
    chosen = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("label_id"), (F.col(label_col) > 0).alias("is_toxic"))
              .orderBy(F.xxhash64("label_id"), "label_id").limit(rows))
    sample = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("body")).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("label_id"))
    found = map_batches(sample.select("body", "is_toxic"), lambda texts, toxic: {
        "words": [" ".join(sorted(features(t))) for t in texts], "toxic": toxic}, "words string,toxic boolean").collect()
    found.sort()
    words, toxic = [set(r[0].split()) for r in found], [r[1] for r in found]
    return fit(words, toxic)


def rate_toxicity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected severity of every text.

    Returns ``doc_id, expected_severity, toxic``, one row per input row (null
    and repeated ids included); a text is toxic from an expected severity of
    0.5. A null or wordless text scores as a text without known words. Other
    columns are not read.
    """
    def per_batch(ids, texts):
        expected = [model.expected(t) for t in texts]
        return {"doc_id": ids, "expected_severity": expected, "toxic": [e >= 0.5 for e in expected]}

    return map_batches(docs.select(F.col(id_col), F.col(text_col)), per_batch,
                       "doc_id long,expected_severity double,toxic boolean")
