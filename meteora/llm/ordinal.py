"""Ordinal regression of graded ratings on hashed text, to select texts by quality."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteora.llm.grams import hashed, mean_weights
from meteora.llm.parts import BATCH_BYTES, batches_of, training_sample

#: Rated texts that a model is fitted on at most.
TRAINING_TEXTS = 3_000
#: Byte sequences of this width are hashed to two to the power of ``BITS`` weights.
WIDTH, BITS = 4, 17
ROUNDS, RATE, RIDGE = 150, 3.0, 1e-7


@dataclass(frozen=True)
class GradeModel:
    """Cumulative-link model: P(grade > k) is the logistic of the text's merit less threshold k."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[bytes]) -> np.ndarray:
        """Probability of a grade above 0, above 1 and so on for each text."""
        merit, _ = mean_weights(texts, self.weights[:, None], WIDTH)
        return _logistic(merit - self.thresholds[None, :])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[bytes], grades: np.ndarray) -> GradeModel:
    """Fit shared weights and ordered thresholds by gradient steps on the likelihood of the grades.

    Grades run from 0 to the highest one given.  Each round moves all weights by
    the mean gradient over all texts, divided by its running size (Adam).
    """
    top = int(grades.max(initial=1))
    owner, code = (np.concatenate(x) for x in zip(*hashed(texts, WIDTH, BITS))) if texts else (np.zeros(0, int),) * 2
    pairs, times = np.unique(owner.astype(np.int64) << BITS | code, return_counts=True)
    owner, code = pairs >> BITS, pairs & (1 << BITS) - 1
    share = times / np.bincount(owner, weights=times, minlength=len(texts))[owner]
    above = np.array([(grades > k).mean() for k in range(top)]) if texts else np.zeros(top)
    base = -np.log((above + 1e-3) / (1 - above + 1e-3))
    # The first threshold and the logarithms of the gaps to the next ones keep them in order.
    free = np.concatenate([base[:1], np.log(np.maximum(np.diff(base), 1e-2))])
    w = np.zeros(1 << BITS)
    slope, size = np.zeros(len(w) + top), np.zeros(len(w) + top)
    rows = np.arange(len(texts))
    for i in range(1, ROUNDS + 1) if texts else ():
        thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        merit = np.bincount(owner, weights=w[code] * share, minlength=len(texts))
        tail = np.pad(_logistic(merit[:, None] - thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        chance = np.maximum(tail[rows, grades] - tail[rows, grades + 1], 1e-9)
        steep = tail * (1 - tail)
        by_merit = (steep[rows, grades] - steep[rows, grades + 1]) / chance / len(texts)
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grades, -steep[rows, grades] / chance / len(texts))
        np.add.at(by_threshold, grades + 1, steep[rows, grades + 1] / chance / len(texts))
        later = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        by_free = np.concatenate([later[:1], later[1:] * np.exp(free[1:])])
        gradient = np.concatenate([np.bincount(code, weights=by_merit[owner] * share, minlength=len(w)) - RIDGE * w, by_free])
        slope = 0.9 * slope + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient**2
        step = slope / (1 - 0.9**i) / (np.sqrt(size / (1 - 0.99**i)) + 1e-9)
        w += RATE * step[: len(w)]
        free += 0.02 * step[len(w) :]
    return GradeModel(w.astype(np.float32), np.cumsum(np.concatenate([free[:1], np.exp(free[1:])])))


def train(rated: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """Fit a model on ``TRAINING_TEXTS`` rows with a grade at most, chosen by a hash of their id."""
    rows = rated.filter(F.col(grade_col) >= 0).select(id_col, F.coalesce(text_col, F.lit("")).alias("text"), F.col(grade_col).cast("int").alias("grade"))
    sample = training_sample(rows, TRAINING_TEXTS, id_col)
    return fit([t.encode() for t in sample["text"].to_pylist()], sample["grade"].to_numpy().astype(np.int64))


def grade(docs: DataFrame, model: GradeModel, least: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected grade and tail probabilities of every whole text.

    Returns ``id_col``, ``expected_grade``, ``tails`` (probability of a grade
    above 0, above 1 and so on) and ``selected``, whether the expected grade
    reaches ``least``.  Null and empty texts get what the thresholds alone say.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in batches_of(batches, BATCH_BYTES):
            tails = shared.value.tails([(t or "").encode() for t in texts])
            expected = tails.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(expected), pa.array(tails.tolist(), pa.list_(pa.float64())), pa.array(expected >= least)],
                [id_col, "expected_grade", "tails", "selected"],
            )

    schema = T.StructType([docs.schema[id_col], *T.StructType.fromDDL("expected_grade double, tails array<double>, selected boolean")])
    return docs.select(id_col, text_col).mapInArrow(run, schema)
