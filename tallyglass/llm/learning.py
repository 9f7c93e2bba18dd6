"""Shared helpers for learned filters: label preparation, bounded sampling and score calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, when, xxhash64

from tallyglass.llm.tables import annotate, select_docs_with_id, store

_MAX_NEWTON_STEPS = 100


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Materialise `doc_id, label` for each document whose 0/1 labels in `label_col` all agree."""
    label = col(label_col).try_cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    consensus = when(F.min(label) == F.max(label), F.min(label)).alias("label")
    by_doc = valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        consensus
    )
    return store(by_doc.dropna(), "labels")


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join the documents' `doc_id` and `text` with a materialised label table."""
    return annotate(select_docs_with_id(docs), labels, "inner")


def sampling_key() -> Column:
    """Return a hash of `doc_id` that gives documents a deterministic pseudo-random order."""
    return xxhash64("doc_id", lit("lot"))


def sample_by_key(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows of a materialised table with the smallest sampling keys.

    Keys are uniformly distributed, so only a range with about twice that many rows needs sorting.
    """
    key_range = min((2 * sample_size + 100) * 2**64 // max(df.count(), 1), 2**64 - 1)
    return (
        df.filter(sampling_key() <= key_range - 2**63)
        .orderBy(sampling_key(), "doc_id")
        .limit(sample_size)
    )


@dataclass(frozen=True)
class Sigmoid:
    """A logistic calibration curve mapping raw classifier scores to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, score: Column) -> Column:
        return 1 / (1 + exp(-(score * self.slope + self.intercept)))

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray, penalty: float) -> "Sigmoid":
        """Fit a logistic regression to classifier scores from held-out rows.

        `penalty` is the L2 penalty on the slope. Unless both classes are present, the curve is
        constant at the smoothed fraction of positive labels, which is 0.5 for empty input.
        """
        n_positive = int(labels.sum())
        weights = np.array(
            [0.0, np.log((n_positive + 1) / (len(labels) - n_positive + 1))]
        )
        if n_positive in (0, len(labels)):
            return cls(*weights.tolist())
        features = np.column_stack([scores, np.ones(len(scores))])
        ridge = np.array([penalty, 1e-9])

        def loss(candidate: np.ndarray) -> float:
            logits = features @ candidate
            return (
                np.sum(np.logaddexp(0, logits) - labels * logits)
                + ridge @ candidate**2 / 2
            )

        for _ in range(_MAX_NEWTON_STEPS):
            probs = np.exp(-np.logaddexp(0, -features @ weights))
            gradient = features.T @ (probs - labels) + ridge * weights
            hessian = (features.T * (probs * (1 - probs))) @ features + np.diag(ridge)
            step = np.linalg.solve(hessian, gradient)
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*weights.tolist())
