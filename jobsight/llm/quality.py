"""A quality score for documents, learned from labelled ones.

Each text becomes a short list of statistics.  Random Fourier features of them
approximate a Gaussian kernel, ridge regression on these is solved from normal
equations that are summed over partitions, and an isotonic curve turns the
regression's output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.llm.batches import Rows, map_rows
from jobsight.session import save_table, ship_package

# Byte classes counted in each stretch of a text.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'\"-()?", b"!",
           b"|", b"%$#*&@^~=+<>{}[]\\/_`")
STRETCH_BYTES, STRETCH_WORDS = 1024, 128
FEATURES, RIDGE, BINS = 384, 1e-3, 1000
# Training rows of this remainder (of their key's CRC-32 by 5) calibrate, the others fit.
CALIBRATION_FOLD = 4

_CLASS_OF = np.full(256, len(CLASSES), np.int64)
for _number, _bytes in enumerate(CLASSES):
    _CLASS_OF[list(_bytes)] = _number


def _stretches(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of the stretch each value lies in, and the stretches' sizes; the last is whole."""
    count = max(1, len(values) // length)
    of = np.minimum(np.arange(len(values)) // length, count - 1)
    return of, np.bincount(of, minlength=count)


def statistics(text: str | None) -> list[float]:
    """Shares of character classes and of repeated words, over the text and in its worst stretch."""
    data = np.frombuffer((text or " ").encode("utf-8", "replace"), np.uint8)
    of, size = _stretches(data, STRETCH_BYTES)
    kinds = len(CLASSES) + 1
    counts = np.bincount(of * kinds + _CLASS_OF[data], minlength=kinds * len(size))
    shares = counts.reshape(-1, kinds)[:, :-1] / size[:, None]
    words = (text or "").split()
    ids = np.fromiter(map(hash, words), np.int64, len(words))
    again = np.zeros((3, max(len(ids), 1)))
    again[0, 1:len(ids)] = ids[1:] == ids[:-1]  # a word right after itself
    for row, run in ((1, 1), (2, 3)):  # words and runs of words seen before in the text
        if len(ids) >= run:
            runs = sum(ids[i:len(ids) - run + 1 + i] * (2 * i + 3) for i in range(run))
            again[row, :len(runs)] = 1
            again[row, np.unique(runs, return_index=True)[1]] = 0
    of, size = _stretches(again[0], STRETCH_WORDS)
    repeats = np.array([np.bincount(of, row) / size for row in again])
    lengths = [np.log1p(len(data)), len(data) / (len(words) + 1) / 10]
    return [float(v) for v in (*np.sqrt(shares.mean(axis=0)), *np.sqrt(shares.max(axis=0)),
                               *repeats.mean(axis=1), *repeats.max(axis=1), *lengths)]


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, stats) of every row; NULL and empty texts have statistics like any other."""
    def measure(rows: Rows) -> Rows:
        for row_key, value in rows:
            yield row_key, statistics(value)

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), f"`{key}` {kind}, stats array<double>", measure)


@dataclass
class Model:
    """Random features of standardised statistics, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    outputs: np.ndarray | None = None
    chances: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        spread = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(spread @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(stats), 0.5)
        return np.interp(self.features(stats) @ self.weights, self.outputs, self.chances)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _new_model(labelled: DataFrame, features: int) -> Model:
    n = 2 * len(CLASSES) + 8
    row = labelled.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(n)])
    mean, scale = np.array([v or 0.0 for v in row.first()]).reshape(2, n)
    random = np.random.default_rng(7)
    return Model(mean, np.maximum(scale, 1e-3), random.normal(0, n ** -0.5, (n, features)),
                 random.uniform(0, 2 * np.pi, features))


def _normal_equations(labelled: DataFrame, model: Model) -> np.ndarray:
    """Sums of products of all features and the label, one small matrix per partition and then in all."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = model.features(_matrix(batch["stats"]))
            total = total + x.T @ np.column_stack([x, batch["label"].to_numpy()])
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"part": [hash(total.tobytes()) % 16],
                                              "sums": [total.ravel()]})

    def add(table: pa.Table) -> pa.Table:
        sums = sum(s.values.to_numpy() for s in table["sums"])
        return pa.table({"part": table["part"][:1], "sums": pa.array([sums])})

    schema = "part long, sums array<double>"
    parts = (labelled.select("stats", "label").mapInArrow(products, schema)
             .groupBy("part").applyInArrow(add, schema).toArrow())
    return sum(s.values.to_numpy() for s in parts["sums"]) if len(parts) else np.zeros(0)


def isotonic(chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest values that never fall, by pooling neighbours that do."""
    pools: list[list[float]] = []
    for chance, weight in zip(chances, weights, strict=True):
        pools.append([chance, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, v, m), (b, w, n) = pools[-2:]
            pools[-2:] = [[(a * v + b * w) / (v + w), v + w, m + n]]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(labelled: DataFrame, calibrating: Column, features: int = FEATURES,
        ridge: float = RIDGE) -> Model:
    """Learn from (stats, label) rows; those that ``calibrating`` marks set the curve.

    All rows are used.  Without any to fit or to calibrate on, every score is 0.5.
    """
    fitting, curve = labelled.where(~calibrating), labelled.where(calibrating)
    model = _new_model(fitting, features)
    ship_package(labelled.sparkSession)
    sums = _normal_equations(fitting, model)
    if not len(sums):
        return model
    sums = sums.reshape(features + 1, features + 2)
    gram, target = sums[:, :-1], sums[:, -1]
    weights = np.linalg.solve(gram + ridge * gram[-1, -1] * np.eye(len(gram)), target)

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = model.features(_matrix(batch["stats"])) @ weights
            yield pa.RecordBatch.from_pydict({"output": out, "label": batch["label"]})

    binned = (curve.select("stats", "label").mapInArrow(outputs, "output double, label double")
              .groupBy(F.floor(F.col("output") * BINS / 2).alias("bin"))  # outputs lie near 0 to 1
              .agg(F.avg("output").alias("output"), F.avg("label").alias("label"),
                   F.count("*").alias("n"))
              .orderBy("bin").toArrow())
    if len(binned):
        model.outputs = binned["output"].to_numpy()
        model.chances = isotonic(binned["label"].to_numpy(), binned["n"].to_numpy().astype(float))
        model.weights = weights
    return model


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, calibrating: Column,
                  key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """(key, score) for every row of ``docs``: the chance, 0 to 1, that its label is 1.

    ``labels`` holds the key and a 0/1 label of some documents.  ``training``
    and ``calibrating`` are conditions on the key: which labels may be learned
    from, and which of those set the calibration curve.  Scores depend on the
    text alone.
    """
    measured = save_table(text_statistics(docs, key, text))
    known = (labels.where(training & F.col(label).isNotNull())
             .select(key, F.col(label).cast("double").alias("label")))
    labelled = save_table(measured.join(known, key))
    model = fit(labelled, calibrating)
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(_matrix(batch["stats"])))], names=[key, "score"])

    return measured.mapInArrow(score, f"`{key}` {kind}, score double")


def fold(key: str) -> Column:
    """0 to 4: a fixed share of keys each, by the CRC-32 of the key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5
