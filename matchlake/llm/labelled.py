"""Training rows and calibration shared by the classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its key as text, modulo ``folds``. NULL keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def hashed_sample(rows: DataFrame, key: str, most: int, largest_share: float = 1.0) -> DataFrame:
    """About ``most`` rows, or ``largest_share`` of all if that is fewer.

    Rows are picked by the hash of ``key``, so they are the same every time.
    """
    share = min(largest_share, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of about ``most`` labelled documents, in order of id.

    The labels are sampled first, so the join sends a list of known length to
    the documents. Rows without an id, label or text are left out.
    """
    chosen = hashed_sample(labels.select("doc_id", F.col(label).alias("label")).dropna(), "doc_id", most)
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows.column("text").combine_chunks(), rows.column("label").to_numpy().astype(np.float64)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression of ``y`` on the columns of ``x``, the constant last."""
    x = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    if not len(y):
        return w
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), slope)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
