"""Bounded samples of labelled documents for the trained classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: a fixed way to set
    documents aside for testing."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor


def known_labels(labels: DataFrame, label_col: str, id_col: str = "doc_id") -> DataFrame:
    """``labelled_id`` and ``label``, one row for each id.  Labels other than 0 and 1 are left out."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    return known.groupBy(F.col(id_col).alias("labelled_id")).agg(F.min(label_col).alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``label`` of about ``per_class`` documents of either
    class at most, chosen by a hash of their id.

    Labels other than 0 and 1 are left out.  Only the chosen ids, bounded by
    ``per_class``, are broadcast; the texts never move."""
    known = known_labels(labels, label_col, id_col)
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) / 1_000_000.0
    chosen = [(F.col("label") == c) & (place < min(1.0, per_class / n)) for c, n in sizes.items()]
    keep = F.lit(False)
    for one in chosen:
        keep |= one
    texts = docs.select(F.col(id_col).alias("labelled_id"), F.col(text_col).alias("text"))  # other columns may have any name
    return texts.join(F.broadcast(known.where(keep)), "labelled_id").select(F.col("labelled_id").alias("id"), "text", "label")


def fit_logistic(x, y, rounds: int = 60, penalty: float = 1.0):
    """Weights and intercept of a ridge-penalised logistic regression (Newton's
    method); x has a few columns."""
    import numpy as np

    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], w[-1]
