"""Text quality from hashed word n-grams.

A logistic regression over hashed single words, word pairs, and the same for the words' shapes (kinds of characters,
not letters), trained one text after another with follow-the-regularised-leader updates, which keep the weights of
uninformative n-grams at exactly zero. A score is a sparse dot product of n-gram shares and weights, so it costs one
pass over the words of a text of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from draftline.llm.labelled import held_out, labelled_sample, read_table
from draftline.llm.words import Memo

BUCKET_BITS = 18
KINDS = bytes(
    97 if 97 <= c <= 122 or c >= 128 else 65 if 65 <= c <= 90 else 57 if 48 <= c <= 57 else c for c in range(256)
)


def word_and_shape(word: bytes) -> int:
    """The word's hash in the upper half and, in the lower, that of its shape: ``Well***`` has the shape ``Aa*``."""
    shape = re.sub(rb"(.)\1+", rb"\1", word.translate(KINDS))
    return (xxh3_64_intdigest(word.lower()) >> 32 << 32) | (xxh3_64_intdigest(shape) >> 32)


def features(text: str | None, memo: Memo) -> np.ndarray:
    """Buckets of every n-gram of the text, repeats included. A word said twice in a row has a bucket of its own."""
    both = memo.of((text or "").encode("utf-8", "replace").split(), np.uint64)
    if not len(both):
        return np.zeros(0, np.int64)
    word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    pairs = np.where(word[1:] == word[:-1], np.uint64(1), word[1:] * np.uint64(3) + word[:-1])
    parts = (word, pairs, shape, shape[1:] * np.uint64(3) + shape[:-1])
    keys = np.concatenate([part + np.uint64(k << 40) for k, part in enumerate(parts)])
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def probability(self, buckets: np.ndarray) -> float:
        dot = self.weights[buckets].mean() if len(buckets) else 0.0
        return float(1 / (1 + np.exp(-np.clip(dot + self.bias, -500, 500))))


def train(
    texts: list[str], labels: list[int], epochs: int = 4, alpha: float = 2.0, beta: float = 0.02, l1: float = 1e-4, l2: float = 1e-4, seed: int = 7
) -> QualityModel:
    """Follow-the-regularised-leader (proximal) updates with a learning rate for each coordinate.

    Without texts every score is one half.
    """
    memo, rng = Memo(word_and_shape), np.random.default_rng(seed)
    rows = [np.unique(features(text, memo), return_counts=True) for text in texts]
    rows = [(np.append(ids, 1 << BUCKET_BITS), np.append(counts / max(1, counts.sum()), 0.2)) for ids, counts in rows]
    z, n = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)

    def weights(ids: np.ndarray) -> np.ndarray:
        pull = np.sign(z[ids]) * l1 - z[ids]
        return np.where(np.abs(z[ids]) <= l1, 0.0, pull / ((beta + np.sqrt(n[ids])) / alpha + l2))

    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            ids, shares = rows[k]
            w = weights(ids)
            gradient = (1 / (1 + np.exp(-np.clip(shares @ w, -50, 50))) - labels[k]) * shares
            step = (np.sqrt(n[ids] + gradient**2) - np.sqrt(n[ids])) / alpha
            z[ids] += gradient - step * w
            n[ids] += gradient**2
    final = weights(np.arange(len(z)))
    return QualityModel(final[:-1].astype(np.float32), float(0.2 * final[-1]))


def quality(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that the text is good; a null or blank text scores as the model's prior."""

    @F.pandas_udf("double")
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo = Memo(word_and_shape)
        for column in columns:
            yield pd.Series([model.probability(features(t, memo)) for t in column], dtype=float)

    return score(text)


def fit(documents: DataFrame, labels: DataFrame, max_texts: int = 4000) -> QualityModel:
    """Train on at most ``max_texts`` labelled documents of each class outside the held-out fifth."""
    sample = labelled_sample(documents, labels, "quality", max_texts)
    return train(sample["text"].tolist(), sample["label"].tolist())


def document_quality(spark: SparkSession, root: str, keep_from: float = 0.3) -> DataFrame:
    """Every document's quality: ``score``, ``predicted`` (1 from a score of ``keep_from``) and whether it was held out."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), quality(F.col("text"), fit(documents, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))
