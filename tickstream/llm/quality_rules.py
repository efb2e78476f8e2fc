"""Quality rules: an isolation forest over the statistics that simple text rules use.

Trees split the good documents at random values of random statistics. A document that such
splits isolate after few steps is unlike the good ones. The path length below which a document
is dropped is calibrated on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.lineage import written_out
from tickstream.llm.text_stats import FEATURES, describe
from tickstream.llm.texts import map_texts
from tickstream.operators.enrich import broadcast_if_small

#: Path lengths are calibrated in steps of one thousandth, which bounds their number.
_STEPS = 1000


def _expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree of ``n`` rows."""
    n = np.maximum(np.asarray(n, float), 1.0)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma)
                    - 2 * (n - 1) / n, 0.0)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays by (tree, node); a node's children are ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    split: np.ndarray
    #: Path length of a row that ends in the node; NaN in nodes that split further.
    length: np.ndarray
    depth: int
    least_path: float = 0.0

    def nodes(self, rows: np.ndarray, steps: int) -> np.ndarray:
        """The node that each row reaches in at most ``steps`` steps, by (tree, row)."""
        trees, at = np.arange(len(self.feature))[:, None], np.arange(len(rows))
        node = np.zeros((len(trees), len(rows)), np.int64)
        for _ in range(steps):
            inner = np.isnan(self.length[trees, node])
            right = rows[at, self.feature[trees, node]] >= self.split[trees, node]
            node = np.where(inner, 2 * node + 1 + right, node)
        return node

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Each row's mean path length over all trees; shorter is more anomalous."""
        trees = np.arange(len(self.feature))[:, None]
        return self.length[trees, self.nodes(rows, self.depth)].mean(0)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)


def _reached(rows: DataFrame, forest: IsolationForest, level: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every node of ``level``, by (tree, node): how many of ``rows`` reach it, and the
    least and greatest value they have in its statistic."""
    first, width = 2 ** level - 1, 2 ** level
    size = len(forest.feature) * width

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, low, high = np.zeros(size, np.int64), np.full(size, np.inf), np.full(size, -np.inf)
        for batch in batches:
            values = _matrix(batch)
            nodes = forest.nodes(values, level)
            tree, row = np.nonzero(nodes >= first)
            node = nodes[tree, row]
            place, value = tree * width + node - first, values[row, forest.feature[tree, node]]
            n += np.bincount(place, minlength=size)
            np.minimum.at(low, place, value)
            np.maximum.at(high, place, value)
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (found, n[found], low[found], high[found])],
            names=["place", "n", "low", "high"])

    found = (rows.select("features")
             .mapInArrow(ranges, "place bigint, n bigint, low double, high double")
             .groupBy("place").agg(F.sum("n"), F.min("low"), F.max("high")).toPandas().to_numpy())
    table = np.zeros((3, size))
    table[:, found[:, 0].astype(int)] = found[:, 1:].T
    return tuple(table.reshape(3, -1, width))


def grow_forest(rows: DataFrame, spread: np.ndarray, trees: int = 100, depth: int = 8,
                seed: int = 7) -> IsolationForest:
    """Grow ``trees`` on all ``rows`` (an array column ``features``), one level of all trees per
    pass. Splits fall up to ``spread`` (per statistic) outside the range of the rows in a node,
    so that a statistic all good documents agree on still sets apart those that differ."""
    rng = np.random.default_rng(seed)
    shape = (trees, 2 ** (depth + 1) - 1)
    forest = IsolationForest(rng.integers(len(spread), size=shape), np.zeros(shape),
                             np.full(shape, np.nan), depth)
    where = rng.uniform(size=shape)
    for level in range(depth + 1):
        n, low, high = _reached(rows, forest, level)
        nodes = slice(2 ** level - 1, 2 ** (level + 1) - 1)
        around = spread[forest.feature[:, nodes]]
        forest.split[:, nodes] = low - around + where[:, nodes] * (high - low + 2 * around)
        ends = (n <= 1) | (level == depth)
        forest.length[:, nodes] = np.where(ends, level + _expected_path(n), np.nan)
    return forest


def calibrated(forest: IsolationForest, rows: DataFrame, most_lost: float) -> IsolationForest:
    """The forest with the threshold that separates the ``good`` from the other ``rows`` best,
    among those that drop at most ``most_lost`` of the good ones."""
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.floor(forest.paths(_matrix(batch)) * _STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(step)],
                                             names=["good", "step"])

    counts = (rows.select("good", "features").mapInArrow(steps, "good boolean, step bigint")
              .groupBy("step").agg(F.count_if("good"), F.count_if(~F.col("good")))
              .orderBy("step").toPandas().to_numpy())
    step, each = counts[:, 0], counts[:, 1:]
    # Shares of the good and the other rows with shorter paths than each step.
    good, other = ((each.cumsum(0) - each) / np.maximum(each.sum(0), 1)).T
    gain = np.where(good <= most_lost, other - good, 0.0)
    if gain.max() <= 0:
        return forest
    return replace(forest, least_path=float(step[gain == gain.max()][-1]) / _STEPS)


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
              text_col: str = "text", label_col: str = "quality",
              most_lost: float = 0.01) -> IsolationForest | None:
    """Grow and calibrate a forest on all labelled documents.

    ``labels`` marks good documents with 1; rows with a NULL id or label are left out.
    None when no good document is labelled: nothing is then known to be anomalous.
    """
    known = broadcast_if_small(labels.select(id_col, label_col).dropna())
    described = map_texts(docs.select(id_col, text_col).join(known, id_col), [id_col, label_col],
                          text_col, {"features": "array<double>"},
                          lambda: lambda text: (describe(text)[1],))
    good = F.col(label_col) == 1
    # Half of the good rows grow the trees; the others show where unseen good rows fall.
    rows = written_out(described.select(
        "features", good.alias("good"),
        (good & (F.pmod(F.xxhash64(id_col), F.lit(2)) == 0)).alias("grows")))
    n_good, n_grow, *spread = rows.agg(
        F.count_if("good"), F.count_if("grows"),
        *[F.stddev_pop(F.get("features", F.lit(i))) for i in range(len(FEATURES))]).first()
    if not n_good:
        return None
    halves = 0 < n_grow < n_good
    # Rounded, as the last digits depend on the order in which Spark adds up.
    forest = grow_forest(rows.where("grows" if halves else "good"),
                         np.array([float(f"{s:.6g}") for s in spread]))
    return calibrated(forest, rows.where("not grows") if halves else rows, most_lost)


def apply_rules(docs: DataFrame, forest: IsolationForest | None, id_col: str = "doc_id",
                text_col: str = "text", least_words: int = 10,
                most_repeated: float = 0.2) -> DataFrame:
    """One row per row of ``docs``: its id, rule statistics, verdicts and path length.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` of the
    words in windows of five words that the text repeats. ``kept``: not failed and no
    shorter path than the forest's threshold. NULL and empty texts have no words and fail.
    Repeated rows get equal results; NULL ids are kept as they are.
    """
    percent = round(100 * most_repeated)

    def start():
        def judge(text: str) -> tuple:
            counts, features = describe(text)
            n, repeated = counts[0], counts[4]
            failed = n < least_words or 100 * repeated > percent * n
            path = float(forest.paths(np.array([features]))[0]) if forest else None
            return (*counts, failed, not failed and (path is None or path >= forest.least_path),
                    path)
        return judge

    return map_texts(docs, [id_col], text_col, {
        "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint",
        "n_dup_lines": "bigint", "n_repeat_words": "bigint", "base_failed": "boolean",
        "kept": "boolean", "path_length": "double"}, start)
