"""Bounded samples of labelled documents, for fitting small models on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.text_stats import describe
from tickstream.llm.texts import map_texts


def pick_ids(rows: DataFrame, id_col: str, limit: int, *more: str) -> DataFrame:
    """At most ``limit`` rows in an order fixed by a hash of their id: a random sample that
    reruns repeat. Rows with a NULL id are left out."""
    return (rows.select(id_col, *more).where(F.col(id_col).isNotNull())
            .orderBy(F.xxhash64(id_col), id_col).limit(limit))


def sampled_features(docs: DataFrame, picked: DataFrame, id_col: str, text_col: str,
                     label_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and labels of the ``picked`` (id, label) rows that have a document.

    ``picked`` must be bounded by the caller: it is broadcast, and its features are
    collected.
    """
    joined = (docs.select(id_col, text_col)
              .join(F.broadcast(picked.select(id_col, label_col)), id_col))
    rows = map_texts(joined, [label_col], text_col, {"features": "array<double>"},
                     lambda: lambda text: (describe(text)[1],)).toPandas()
    if rows.empty:
        return np.zeros((0, 0)), np.zeros(0)
    return np.stack(rows["features"]).astype(float), rows[label_col].to_numpy(float)
