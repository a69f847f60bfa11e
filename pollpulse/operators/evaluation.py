"""Classification metrics from distributed confusion counts.

Every metric is derived from ``groupBy(label, prediction).count()``: at most classes²
rows, whatever the number of scored users.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def confusion(pairs: DataFrame, label: str = "label", pred: str = "prediction") -> tuple[list, np.ndarray]:
    rows = pairs.groupBy(label, pred).count().collect()
    classes = sorted({r[label] for r in rows} | {r[pred] for r in rows})
    pos = {c: i for i, c in enumerate(classes)}
    m = np.zeros((len(classes), len(classes)))
    for r in rows:
        m[pos[r[label]], pos[r[pred]]] += r["count"]
    return classes, m


def per_class(m: np.ndarray):
    tp = np.diag(m)
    predicted = m.sum(axis=0)
    true = m.sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        precision = np.where(predicted > 0, tp / np.where(predicted > 0, predicted, 1), 0.0)
        recall = np.where(true > 0, tp / np.where(true > 0, true, 1), 0.0)
        s = precision + recall
        f1 = np.where(s > 0, 2 * precision * recall / np.where(s > 0, s, 1), 0.0)
    return precision, recall, f1, true


def weighted_scores(pairs: DataFrame, label: str = "label", pred: str = "prediction") -> dict[str, float]:
    """Weighted F1, weighted recall and accuracy (weighted recall equals accuracy)."""
    _, m = confusion(pairs, label, pred)
    precision, recall, f1, support = per_class(m)
    total = support.sum()
    if total == 0:
        return {"f1_weighted": 0.0, "recall_weighted": 0.0, "accuracy": 0.0}
    return {
        "f1_weighted": float((f1 * support).sum() / total),
        "recall_weighted": float((recall * support).sum() / total),
        "accuracy": float(np.trace(m) / total),
    }


def classification_report(spark: SparkSession, pairs: DataFrame, label: str = "label",
                          pred: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Any 0/0 gives 0; the accuracy row holds the accuracy in every metric column.
    """
    classes, m = confusion(pairs, label, pred)
    precision, recall, f1, support = per_class(m)
    total = float(support.sum())
    rows = [(str(c), float(precision[i]), float(recall[i]), float(f1[i]), int(support[i]))
            for i, c in enumerate(classes)]
    acc = float(np.trace(m) / total) if total else 0.0
    rows.append(("accuracy", acc, acc, acc, int(total)))
    k = len(classes)
    rows.append(("macro avg", float(precision.mean()) if k else 0.0, float(recall.mean()) if k else 0.0,
                 float(f1.mean()) if k else 0.0, int(total)))
    w = support / total if total else support
    rows.append(("weighted avg", float((precision * w).sum()), float((recall * w).sum()),
                 float((f1 * w).sum()), int(total)))
    return spark.createDataFrame(rows, "class_name string, precision double, recall double, f1 double, support bigint")
