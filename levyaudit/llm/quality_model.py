"""Document quality learned from a few labels by co-training.

Two classifiers see different views of a document: one its text (byte trigram
frequencies), the other its metadata (language, source, length). In each round
both are fitted on the labelled sample and on the documents that the other
labelled with confidence in the round before. At the end each view is
calibrated on labelled documents held out from fitting, and the calibrated views
are combined into one score for every document.

Fitting works on bounded samples (``max_labelled`` and ``max_unlabelled``
documents, whole texts); scoring covers every document, in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levyaudit.llm.words import chunks

TEXT_BITS = 10
METADATA_SLOTS = 256


def _trigrams(data: np.ndarray) -> np.ndarray:
    wide = data.astype(np.uint32)
    joined = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - TEXT_BITS)


def text_scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's byte trigrams; 0 for a text of fewer than three bytes."""
    out = np.zeros(len(column))
    for chunk in chunks(column):
        if len(chunk.data) < 3:
            continue
        sums = np.concatenate([[0.0], np.cumsum(weights[_trigrams(chunk.data)], dtype=np.float64)])
        ends = np.maximum(chunk.bounds[1:] - 2, chunk.bounds[:-1])
        starts = np.minimum(chunk.bounds[:-1], len(sums) - 1)
        ends = np.minimum(ends, len(sums) - 1)
        out[chunk.first : chunk.first + chunk.n] = (sums[ends] - sums[starts]) / np.maximum(1, ends - starts)
    return out


def _text_features(column: pa.Array) -> pa.Array:
    rows = []
    for chunk in chunks(column):
        for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:], strict=True):
            own = _trigrams(chunk.data[a:b]) if b - a > 2 else np.zeros(0, dtype=np.uint32)
            rows.append((np.bincount(own, minlength=1 << TEXT_BITS) / max(1, len(own))).astype("<f4").tobytes())
    return pa.array(rows, pa.binary())


def metadata_slots(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hashed feature numbers of metadata columns; numbers count by their power of two, null is a value too."""
    made = []
    for name in columns:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, T.NumericType):
            value = F.floor(F.log2(F.greatest(value.cast("double"), F.lit(0.0)) + 1))
        made.append(F.pmod(F.xxhash64(F.lit(name), value.cast("string")), F.lit(METADATA_SLOTS)).cast("int"))
    return F.array(*made)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated gradient descent on standardised features."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = ((x - mean) / spread).astype(np.float32)
    probe = np.ones(z.shape[1], dtype=np.float32)
    for _ in range(10):  # largest eigenvalue, for the step length
        probe = z.T @ (z @ probe)
        size = float(np.linalg.norm(probe))
        probe /= max(size, 1e-12)
    rate = 1 / (0.25 * max(size, len(z)) / len(z) + penalty)
    w = ahead = np.zeros(z.shape[1], dtype=np.float32)
    b = ahead_b = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    for k in range(steps):
        error = (_sigmoid(z @ ahead + ahead_b) - y).astype(np.float32)
        next_w = ahead - rate * (z.T @ error / len(z) + penalty * ahead)
        next_b = ahead_b - rate * float(error.mean())
        pull = k / (k + 3)
        ahead, ahead_b = next_w + pull * (next_w - w), next_b + pull * (next_b - b)
        w, b = next_w, next_b
    return w / spread, b - float((w / spread) @ mean)


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views, and of the intercept, text and metadata log-odds in the combined score."""

    text: np.ndarray
    text_bias: float
    metadata: np.ndarray
    metadata_bias: float
    combined: tuple[float, float, float]
    metadata_cols: tuple[str, ...]


def co_train(
    text: np.ndarray, metadata: np.ndarray, labels: np.ndarray, metadata_cols: Sequence[str], rounds: int = 3, confident: float = 0.97
) -> QualityModel:
    """Fit both views on feature matrices; ``labels`` is 1, 0, or -1 where unknown."""
    known = np.flatnonzero(labels >= 0)
    names = tuple(metadata_cols)
    if len(set(labels[known].tolist())) < 2:
        rate = (np.sum(labels[known]) + 1) / (len(known) + 2)
        return QualityModel(np.zeros(text.shape[1]), 0.0, np.zeros(metadata.shape[1]), 0.0, (float(np.log(rate / (1 - rate))), 0.0, 0.0), names)
    held, fitted, pool = known[::4], np.setdiff1d(known, known[::4]), np.flatnonzero(labels < 0)
    views = (text, metadata)
    given = [np.full(len(pool), -1), np.full(len(pool), -1)]  # what each view is told by the other
    for _ in range(rounds):
        models = []
        for view, told in zip(views, given, strict=True):
            rows = np.concatenate([fitted, pool[told >= 0]])
            models.append(fit_logistic(view[rows], np.concatenate([labels[fitted], told[told >= 0]])))
        sure = []
        for view, (w, b) in zip(views, models, strict=True):
            p = _sigmoid(view[pool] @ w + b)
            sure.append(np.where(p >= confident, 1, np.where(p <= 1 - confident, 0, -1)))
        given = sure[::-1]
    logits = np.stack([view[held] @ w + b for view, (w, b) in zip(views, models, strict=True)], axis=1)
    truth = labels[held]
    calibrated = [fit_logistic(logits[:, [k]], truth, 1e-2) for k in (0, 1)]
    both = np.stack([logits[:, k] * w[0] + b for k, (w, b) in enumerate(calibrated)], axis=1)
    weights, bias = fit_logistic(both, truth, 1e-2)
    (tw, tb), (mw, mb) = [(w * c[0][0], b * c[0][0] + c[1]) for (w, b), c in zip(models, calibrated, strict=True)]
    return QualityModel(tw, float(tb), mw, float(mb), (float(bias), float(weights[0]), float(weights[1])), names)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, metadata_cols: Sequence[str] = ("lang", "source", "n_chars"), label_col: str = "quality",
    max_labelled: int = 6000, max_unlabelled: int = 3000, rounds: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> QualityModel:
    """Co-train on at most ``max_labelled`` labelled and ``max_unlabelled`` other documents, drawn by a hash of their ids.

    Labels other than 0 and 1, null labels and labels of unknown documents are
    ignored. Without labels of both kinds every document gets the same score.
    """
    key = F.xxhash64(F.lit(1), "_id")
    named = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).where("_label in (0, 1)").dropDuplicates(["_id"])
    some = named.orderBy(key, "_id").limit(max_labelled)
    others = docs.select(F.col(id_col).alias("_id")).distinct().orderBy(key, "_id").limit(max_unlabelled).withColumn("_label", F.lit(-1))
    chosen = some.unionByName(others).groupBy("_id").agg(F.max("_label").alias("_label"))  # at most max_labelled + max_unlabelled rows
    features = F.arrow_udf(_text_features, "binary")
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select(
        F.col("_id"), F.col("_label"), metadata_slots(docs, metadata_cols).alias("slots"), features(F.col(text_col)).alias("text")
    ).collect()
    rows.sort(key=lambda r: (r["_id"], r["text"]))
    text = np.array([np.frombuffer(r["text"], dtype="<f4") for r in rows], dtype=np.float32).reshape(len(rows), 1 << TEXT_BITS)
    metadata = np.zeros((len(rows), METADATA_SLOTS), dtype=np.float32)
    for at, row in enumerate(rows):
        np.add.at(metadata[at], row["slots"], 1)
    return co_train(text, metadata, np.array([r["_label"] for r in rows], dtype=np.int64), metadata_cols, rounds)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """Add ``text_score``, ``metadata_score`` and ``quality_score`` (probabilities) and ``good`` to every row.

    ``good`` is true from ``threshold`` on. An empty or null text is judged by
    its metadata and the text view's intercept. Nothing is dropped; existing
    columns with these names are replaced.
    """
    weights, bias = model.text.astype(np.float64), model.text_bias

    def text_view(column: pa.Array) -> pa.Array:
        return pa.array(text_scores(column, weights) + bias)

    slots = F.array(*(F.lit(float(w)) for w in model.metadata))
    metadata = F.aggregate(metadata_slots(docs, model.metadata_cols), F.lit(model.metadata_bias), lambda total, slot: total + F.get(slots, slot))
    base, by_text, by_metadata = model.combined
    scored = docs.withColumns({"_text": F.arrow_udf(text_view, "double")(F.col(text_col)), "_metadata": metadata})
    odds = F.lit(base) + by_text * F.col("_text") + by_metadata * F.col("_metadata")

    def probability(z: Column) -> Column:
        return 1 / (1 + F.exp(-z))

    return scored.withColumns({
        "text_score": probability(F.col("_text")), "metadata_score": probability(F.col("_metadata")), "quality_score": probability(odds),
    }).withColumn("good", F.col("quality_score") >= threshold).drop("_text", "_metadata")
