"""Toxicity of documents from subword vectors.

A text is the bag of the n-grams of its words. Each n-gram has a vector, the vectors are averaged,
and a linear softmax turns the average into the chance that the text is toxic. Vectors and softmax
are trained together. A misspelt word shares most of its n-grams with the word that was learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedtox.llm.textblocks import Block, blocks, with_single_spaces, word_ngrams

LENGTHS = (3, 4, 5)
BUCKETS = 1 << 18
BLOCK = 1 << 19  # entries of the training texts' bags that are worked on at once, to save memory
SCALE = 100.0  # averages over long texts are small; this keeps their gradients in reach


@dataclass
class ToxicityModel:
    vectors: np.ndarray  # BUCKETS x dimensions
    weights: np.ndarray  # dimensions x 2 classes
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of each text to be toxic; one without words has the score of an empty bag."""
        # The difference of the two classes is linear in the average, so it can be taken first.
        lean = np.append(self.vectors @ (self.weights[:, 1] - self.weights[:, 0]), 0).astype(np.float32)
        logits = [_mean_lean(block, lean) for block in blocks(texts, lower=True)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([*logits, np.zeros(0)]) * SCALE - self.bias[0] + self.bias[1], -30, 30)))


def _mean_lean(block: Block, lean: np.ndarray) -> np.ndarray:
    data = with_single_spaces(block)
    total, count = np.zeros(block.n_docs), np.zeros(block.n_docs)
    for length in LENGTHS:
        grams = word_ngrams(data, length, BUCKETS)
        total += np.add.reduceat(lean[grams], block.starts[:-1], dtype=np.float64)  # -1 reads the last entry, 0
        count += np.add.reduceat(grams >= 0, block.starts[:-1], dtype=np.int64)
    return total / np.maximum(count, 1)


def _bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct buckets of all texts one after another, their shares in the text, and where each text starts."""
    grams, shares, starts = [], [], [0]
    for block in blocks(pa.array(texts, pa.large_string()), lower=True):
        data = with_single_spaces(block)
        found = [word_ngrams(data, length, BUCKETS) for length in LENGTHS]
        for a, b in zip(block.starts[:-1], block.starts[1:], strict=True):
            own = np.concatenate([f[a:b] for f in found])
            own, n = np.unique(own[own >= 0], return_counts=True)
            grams.append(own)
            shares.append((n / max(1, n.sum())).astype(np.float32))
            starts.append(starts[-1] + len(own))
    return np.concatenate(grams), np.concatenate(shares), np.array(starts)


def train(texts: list[str | None], labels: list[int], dimensions: int = 8, steps: int = 120, rate: float = 0.05, least_texts: int = 3, decay: float = 2e-4, seed: int = 0) -> ToxicityModel:
    """Fit vectors and softmax by full-batch Adam. N-grams of fewer than ``least_texts`` texts keep a zero vector."""
    rng = np.random.default_rng(seed)
    y = np.array(labels, dtype=np.float64)
    model = ToxicityModel(np.zeros((BUCKETS, dimensions)), rng.normal(0, 1, (dimensions, 2)), np.zeros(2))
    if len(set(labels)) < 2:  # nothing to tell apart
        model.bias[1] = 20 if len(y) and y[0] else -20
        return model
    grams, shares, starts = _bags(texts)
    used = np.flatnonzero(np.bincount(grams, minlength=BUCKETS) >= least_texts)
    place = np.full(BUCKETS, -1, dtype=np.int32)
    place[used] = np.arange(len(used))
    column = place[grams]
    del grams  # the arrays of all entries take most of the memory here, so no spare one is held
    keep = column >= 0
    column = column[keep]
    shares = shares[keep]
    shares *= np.float32(SCALE)
    row = np.repeat(np.arange(len(y), dtype=np.int32), np.diff(starts))[keep]
    entries = [slice(a, a + BLOCK) for a in range(0, len(row), BLOCK)]
    even = np.where(y > 0, 0.25 / y.sum(), 0.75 / (len(y) - y.sum()))  # toxic texts are the rarer ones
    parts = [rng.normal(0, 0.01, (len(used), dimensions)), model.weights, model.bias]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        vectors, weights, bias = parts
        # Averages and gradients of the vectors go through one number a text, as there are two classes.
        lean = vectors @ (weights[:, 1] - weights[:, 0])
        logits, pull = np.full(len(y), bias[1] - bias[0]), np.zeros(len(used))
        for e in entries:
            logits += np.bincount(row[e], lean[column[e]] * shares[e], len(y))
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) * even
        for e in entries:
            pull += np.bincount(column[e], error[row[e]] * shares[e], len(used))
        toward = vectors.T @ pull
        gradients = [np.outer(pull, weights[:, 1] - weights[:, 0]), np.stack([-toward, toward], axis=1), np.array([-error.sum(), error.sum()])]
        for k in range(dimensions):
            gradients[0][:, k] += decay * vectors[:, k]
        for whole in zip(parts, gradients, mean, square, strict=True):
            for a in range(0, len(whole[0]), BLOCK // 32):
                p, g, m, s = (x[a : a + BLOCK // 32] for x in whole)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    model.vectors[used], model.weights, model.bias = parts
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_class: int = 1500) -> ToxicityModel:
    """Train on at most ``per_class`` documents of each label, drawn by a hash of the id.

    Only ids and labels take part in the draw, and only the texts of drawn documents come to the driver, one for
    each id. Rows without an id or label are left out; without any toxic document, nothing is held to be toxic.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null")
    known = known.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi").groupBy("id").agg(F.max("label").alias("label"))
    drawn = [r for label in (0, 1) for r in known.where(F.col("label") == label).orderBy(F.xxhash64(F.lit("toxicity"), "id"), "id").limit(per_class).collect()]
    chosen = F.broadcast(spark.createDataFrame(drawn, known.schema))  # at most 2 * per_class ids
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    rows = sorted((r["id"], r["text"], r["label"]) for r in texts.select("id", F.coalesce("text", F.lit("")).alias("text"), "label").collect())
    return train([text for _, text, _ in rows], [label for _, _, label in rows])


def toxicity_score(model: ToxicityModel):
    """Column function: text to the chance that it is toxic; null counts as empty."""
    shared = _shared(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.scores(texts))

    return score


def _shared(value):
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(value)
