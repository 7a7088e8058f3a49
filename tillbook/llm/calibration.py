"""Training rows for classifiers, and turning their raw scores into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, most: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``text`` and ``label`` (0 or 1) of at most ``most`` labelled rows, picked by a hash
    of their id. That bound also bounds the table that the join broadcasts."""
    chosen = (
        labels.filter(F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("__id"), "__id", "label")
        .limit(most)
    )
    texts = docs.select(F.col(id_col).alias("__id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "__id").select("text", "label")


def fitted_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[float, float, float, float]:
    """(mean, spread, slope, intercept) of a logistic curve through raw scores ``x`` and labels
    ``y``, by Newton steps. With one label only, the curve is flat at that label's smoothed rate."""
    rate = (y.sum() + 0.5) / (len(y) + 1)
    beta = np.array([0.0, np.log(rate / (1 - rate))])
    mean, spread = (float(x.mean()), float(x.std()) or 1.0) if len(x) else (0.0, 1.0)
    if 0 < y.sum() < len(y):
        design = np.column_stack([(x - mean) / spread, np.ones(len(x))])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ beta, -35, 35)))
            slope = design.T @ (p - y) + penalty * beta
            curve = (design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
            step = np.linalg.solve(curve, slope)
            beta = beta - np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-8:
                break
    return mean, spread, float(beta[0]), float(beta[1])


def probability(x: np.ndarray, curve: tuple[float, float, float, float]) -> np.ndarray:
    mean, spread, slope, intercept = curve
    return 1 / (1 + np.exp(-np.clip(slope * (np.asarray(x) - mean) / spread + intercept, -35, 35)))
