"""What the near-duplicate operators share: links inside one task, and stored steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerflow.session import new_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step's table to the shared work folder and read it back, so that it is worked out once."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lowest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``ids``, the smallest id it reaches over links between positions ``a`` and ``b``."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    a, b = rank[a], rank[b]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return ids[order][label][rank]
        label = new
