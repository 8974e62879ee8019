"""Score texts for quality with a kernel model on document statistics.

Statistics of a text (lengths, signs, letter case, repetition) pass through random Fourier
features, whose inner products approximate a Gaussian kernel.  Ridge regression on them needs
only sums over rows, so every partition contributes one small matrix and no task sees the
whole table.  The sums are kept per fold: the model without a fold scores that fold's rows,
and isotonic regression on those honest scores turns raw scores into probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.llm import text_arrays

STATISTICS = ("words", "bytes_per_word", "symbols", "shouts", "bars", "stops", "capitals", "digits",
              "lines", "beyond_ascii", "distinct_words", "distinct_triples")
FOURIER_FEATURES = 128
FOLDS = 4
RIDGE = 1e-3
BINS = 1000

# Byte classes counted per text: 1 symbols, 2 exclamation marks, 3 bars, 4 stops and commas,
# 5 capitals, 6 digits, 7 line ends, 8 bytes beyond ASCII, 9 small letters.
_CLASS = np.zeros(256, dtype=np.int64)
for _number, _bytes in enumerate((b"#*$%&<>@=~^_\\{}[]", b"!", b"|", b".,;:?", bytes(range(65, 91)), b"0123456789",
                                  b"\n", bytes(range(128, 256)), bytes(range(97, 123))), 1):
    _CLASS[list(_bytes)] = _number


def _distinct(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Number of different values in each row."""
    tagged = values ^ text_arrays.mix(rows.astype(np.uint64))
    _, first = np.unique(tagged, return_index=True)
    return np.bincount(rows[first], minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty or null text gives zeros."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for first, end, data, offsets in text_arrays.text_slices(texts):
        n = end - first
        size = np.diff(offsets)
        counts = np.bincount(np.repeat(np.arange(n) * 10, size) + _CLASS[data], minlength=10 * n).reshape(n, 10)
        starts, ends, word_of = text_arrays.word_spans(data, offsets)
        words = np.diff(word_of)
        rows = np.repeat(np.arange(n), words)
        hashes = text_arrays.word_hashes(data, starts, ends)
        triples = hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7)
        inside = rows[:-2] == rows[2:]
        per_word = 1 / np.maximum(words, 1)
        letters = np.maximum(counts[:, 5] + counts[:, 9], 1)
        out[first:end] = np.column_stack([
            np.log1p(words), np.log1p(size * per_word),
            *(np.sqrt(counts[:, k] * per_word) for k in (1, 2, 3, 4)), counts[:, 5] / letters,
            np.sqrt(counts[:, 6] * per_word), np.sqrt(counts[:, 7] * per_word), counts[:, 8] / np.maximum(size, 1),
            _distinct(hashes, rows, n) * per_word,
            _distinct(triples[inside], rows[:-2][inside], n) / np.maximum(words - 2, 1)])
    return out


@dataclass
class QualityModel:
    """Centre, scale, random directions and phases, ridge weights, and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def fourier(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.centre) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(stats)), waves])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of good quality; raw scores order texts on one step of the curve."""
        raw = self.fourier(stats) @ self.weights
        return 0.99 * np.interp(raw, self.knots, self.levels) + 0.01 * np.clip(raw, 0, 1)


def isotonic(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The non-decreasing rates nearest to good/total, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for g, t in zip(good, total):
        pools.append([g, t, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g2, t2, n2 = pools.pop()
            pools[-1] = [pools[-1][0] + g2, pools[-1][1] + t2, pools[-1][2] + n2]
    return np.concatenate([np.full(n, g / t) for g, t, n in pools]) if pools else np.zeros(0)


def _triangle(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(size)


def fit_quality_model(docs: DataFrame, labels: DataFrame, fold: str, text: str = "text", doc_id: str = "doc_id",
                      label: str = "quality", seed: int = 11) -> QualityModel:
    """Fit on all rows of ``docs`` with a 0 or 1 in ``labels``.

    ``fold`` is an SQL expression that deals rows to folds 1 to 4 by their id; rows with
    another value are left out.  The text is read once and shrinks to twelve numbers before
    it meets the labels.  Rows without a usable label teach nothing, repeated ones count
    repeatedly; with no labelled row at all every text scores about 0.5."""
    schema = T.StructType([T.StructField("id", docs.schema[doc_id].dataType), T.StructField("fold", T.IntegerType()),
                           T.StructField("stats", T.ArrayType(T.DoubleType()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            stats = statistics(b.column(2))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(stats) + 1, dtype=np.int32) * stats.shape[1]),
                                            pa.array(stats.ravel()))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), flat], names=schema.names)

    measured = (docs.select(F.col(doc_id).alias("id"), F.expr(fold).cast("int").alias("fold"), F.col(text).alias("t"))
                .filter(F.col("fold").between(1, FOLDS)).mapInArrow(measure, schema))
    known = (labels.filter(F.col(label).isin(0, 1))
             .select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("y")))
    train = measured.join(known, "id").select("fold", "y", "stats").checkpoint()

    moments = train.agg(*[f(F.col("stats")[i]) for i in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop)]).first()
    moments = np.array([m or 0.0 for m in moments]).reshape(-1, 2)
    draw = np.random.default_rng(seed)
    d = len(STATISTICS)
    model = QualityModel(moments[:, 0], np.maximum(moments[:, 1], 1e-6), draw.normal(size=(d, FOURIER_FEATURES)) / np.sqrt(d),
                         draw.uniform(0, 2 * np.pi, FOURIER_FEATURES), np.zeros(FOURIER_FEATURES + 1), np.array([0.0]), np.array([0.5]))

    width = FOURIER_FEATURES + 2  # a constant, the features, and the label as last column
    upper = _triangle(width)

    def partial_sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS + 1, width, width))
        for p in parts:
            z = np.column_stack([model.fourier(np.stack(p["stats"].to_numpy())), p["y"]]) if len(p) else np.zeros((0, width))
            for f in range(1, FOLDS + 1):
                part = z[p["fold"].to_numpy() == f]
                sums[f] += part.T @ part
        yield pd.DataFrame({"fold": range(1, FOLDS + 1), "sums": [sums[f][upper] for f in range(1, FOLDS + 1)]})

    cells = (train.mapInPandas(partial_sums, "fold int, sums array<double>")
             .select("fold", F.posexplode("sums").alias("cell", "v")).groupBy("fold", "cell").agg(F.sum("v").alias("v")).toPandas())
    sums = np.zeros((FOLDS + 1, width, width))
    sums[cells["fold"], upper[0][cells["cell"]], upper[1][cells["cell"]]] = cells["v"]
    sums = sums + np.triu(sums, 1).transpose(0, 2, 1)

    def solve(total: np.ndarray) -> np.ndarray:
        return np.linalg.solve(total[:-1, :-1] + np.eye(width - 1) * (RIDGE * total[0, 0] + 1e-9), total[:-1, -1])

    model.weights = solve(sums.sum(axis=0))
    without = np.stack([solve(sums.sum(axis=0) - sums[f]) for f in range(FOLDS + 1)])

    def honest_bins(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in parts:
            if len(p):
                raw = (model.fourier(np.stack(p["stats"].to_numpy())) * without[p["fold"]]).sum(axis=1)
                yield pd.DataFrame({"bin": np.clip(np.floor((raw + 0.5) * BINS / 2), 0, BINS - 1).astype(int), "y": p["y"]})

    bins = (train.mapInPandas(honest_bins, "bin int, y double").groupBy("bin")
            .agg(F.sum("y").alias("good"), F.count("*").alias("total")).orderBy("bin").toPandas())
    if len(bins):
        model.knots = (bins["bin"].to_numpy() + 0.5) * 2 / BINS - 0.5
        model.levels = isotonic(bins["good"].to_numpy(float), bins["total"].to_numpy(float))
    return model


def score_documents(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the model's ``score`` (0 to 1) to every row.  Null and empty texts are scored too;
    other columns stay, a column named ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield pd.Series(shared.value.score(statistics(pa.array(t, pa.large_string(), from_pandas=True))))

    return docs.withColumn(score, of(F.col(text)))
