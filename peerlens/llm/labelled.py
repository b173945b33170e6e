"""Labelled documents for the classifiers, and a small logistic fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_documents(documents: DataFrame, labels: DataFrame, label: str, most: int, folds: int = 5) -> DataFrame:
    """``doc_id, text, label`` of up to ``most`` labelled documents outside the held-out fold.

    Fold 0 of the crc32 of ``doc_id`` as text is held out. Where there are more labelled documents, those with
    the least hash of their id are taken. Null labels, ids and texts teach nothing.
    """
    outside = F.crc32(F.col("doc_id").cast("string")) % folds != 0
    chosen = (labels.where(outside & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w
