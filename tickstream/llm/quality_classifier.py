"""Quality classifier learned from trusted positives and unlabelled web text.

No document is ever trusted to be bad: the loss of the negative class is estimated as that
of all unlabelled text less the share that its good part explains, and never taken below
zero, where a flexible model would otherwise overfit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.labelled import pick_ids, sampled_features
from tickstream.llm.lineage import written_out
from tickstream.llm.text_stats import describe
from tickstream.llm.texts import map_texts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised statistics and their squares."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((np.atleast_2d(rows) - self.centre) / self.scale, -4, 4)
        return np.hstack([z, z * z, np.ones((len(z), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.inputs(rows) @ self.weights)


def _risk_and_slope(inputs: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The sum of all scores, and its slope by the weights."""
    s = _sigmoid(inputs @ weights)
    return s.sum(), inputs.T @ (s * (1 - s))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float,
                            over_all: Callable[[QualityModel], tuple[float, np.ndarray]] | None = None,
                            rounds: int = 4, steps: int = 1500, rate: float = 0.02,
                            decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk with the sigmoid loss by full-batch Adam.

    ``over_all`` gives the mean score and its slope over all unlabelled text, of which
    ``unlabelled`` is then only a sample. The sample says how the risk bends; each round
    shifts its height and slope to those of all text, and goes on to the new minimum.
    """
    centre = np.median(good, 0)
    scale = np.maximum(good.std(0), 1e-2)
    w = np.zeros(2 * good.shape[1] + 1)
    w[-1] = 1.0
    model = QualityModel(centre, scale, w)
    p, u = model.inputs(good), model.inputs(unlabelled)
    mean = lambda x, w: [v / len(x) for v in _risk_and_slope(x, w)]

    def descend(w: np.ndarray, steps: int, rate: float, more_risk: float, more_slope) -> np.ndarray:
        m, v = 0.0, 0.0
        for k in range(1, steps + 1):
            (risk_p, slope_p), (risk_u, slope_u) = mean(p, w), mean(u, w)
            of_negative = slope_u + more_slope - prior * slope_p
            # Below zero the negative risk is only overfitting, so the step undoes it.
            above = risk_u + more_risk - prior * risk_p >= 0
            g = (of_negative - prior * slope_p if above else -of_negative) + decay * w
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            w = w - rate * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.999 ** k)) + 1e-8)
        return w

    w = descend(w, steps, rate, 0.0, 0.0)
    for _ in range(rounds if over_all else 0):
        risk, slope = over_all(QualityModel(centre, scale, w))
        here = mean(u, w)
        w = descend(w, steps // 5, rate / 4, risk - here[0], slope - here[1])
    return QualityModel(centre, scale, w)


def _over_all(features: DataFrame, model: QualityModel) -> tuple[float, np.ndarray]:
    """Mean score of all rows of ``features``, and its slope by the model's weights."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(model.weights) + 2)
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                risk, slope = _risk_and_slope(model.inputs(rows), model.weights)
                total += [batch.num_rows, risk, *slope]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)],
                                         names=["place", "total"])

    rows = (features.mapInArrow(sums, "place bigint, total double").groupBy("place")
            .agg(F.sum("total").alias("total")).orderBy("place").collect())
    n, risk, *slope = [r.total for r in rows]
    return risk / n, np.array(slope) / n


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality",
                sample_rows: int = 20_000) -> QualityModel | None:
    """Fit on at most ``sample_rows`` labelled rows and on all of ``docs`` as unlabelled text.

    ``labels`` marks trusted documents with 1. Its other rows serve only to estimate the
    class prior, the share of good documents. Labelled rows with a NULL id or label are left
    out. None when no good document is labelled.
    """
    known = labels.dropna(subset=[label_col])
    rows, marks = sampled_features(docs, pick_ids(known, id_col, sample_rows, label_col),
                                   id_col, text_col, label_col)
    if not (marks == 1).any():
        return None
    features = written_out(map_texts(docs, [], text_col, {"features": "array<double>"},
                                     lambda: lambda text: (describe(text)[1],)))
    # About as many rows as the labelled sample may have, however many documents there are.
    some = features.where(F.rand(7) * features.count() < sample_rows).collect()
    return fit_positive_unlabelled(
        rows[marks == 1], np.array([r.features for r in some]), float((marks == 1).mean()),
        lambda model: _over_all(features, model))


def score_quality(docs: DataFrame, model: QualityModel | None, keep: list[str],
                  text_col: str = "text") -> DataFrame:
    """The ``keep`` columns with ``score`` (0 to 1, higher is better) and ``predicted``
    (1 from a score of 0.5). NULL texts and texts without words score 0; without a model
    every other score is 0.5."""
    def start():
        def judge(text: str) -> tuple:
            counts, features = describe(text)
            score = (0.0 if not counts[0] else 0.5 if model is None
                     else float(model.score(np.array(features))[0]))
            return score, int(score >= 0.5)
        return judge

    return map_texts(docs, keep, text_col, {"score": "double", "predicted": "int"}, start)
