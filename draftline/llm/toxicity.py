"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character n-grams, a passage is the mean of its words, and a linear
softmax over that mean gives the class. Vectors and softmax are trained together, so a misspelling that was never
seen still scores through the n-grams it shares with known words. Labels belong to whole texts; the classifier
learns them passage by passage, and a text is as toxic as its worst passage, however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftline.llm.labelled import held_out, labelled_rows, read_table

PASSAGE_WORDS = 16
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
GRAM_SIZES = (3, 4, 5)
SEPARATORS = b" \t\n\r\x0b\x0c.,;:!?\"'()[]{}*#$%&|<>/\\=+_~`^"
TO_SPACES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


def subwords(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Buckets of the character n-grams of every word, the word each belongs to, and the number of words.

    N-grams are runs of UTF-8 bytes of the lower-cased word with a space at either end; none spans two words.
    A word said several times in a row counts once, or the mean of a passage would be that one word's.
    """
    words = (text or "").lower().encode("utf-8", "replace").translate(TO_SPACES).split()
    words = [word for word, before in zip(words, [b"", *words], strict=False) if word != before]
    line = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    starts_here = np.cumsum(line == 32, dtype=np.int32)
    packed = line.astype(np.uint64)
    ids, owners = [], []
    for n in range(2, GRAM_SIZES[-1] + 1 if words else 0):
        packed = (packed[:-1] << np.uint64(8)) | line[n - 1 :]
        if n in GRAM_SIZES:
            whole = np.flatnonzero(starts_here[n - 2 : len(line) - 1] == starts_here[: len(packed)])
            ids.append(((packed[whole] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS))
            owners.append(starts_here[whole] - 1)
    if not ids:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    return np.concatenate(ids).astype(np.int64), np.concatenate(owners), len(words)


@dataclass
class ToxicityModel:
    """``gram_scores``: what each n-gram adds to the log-odds (its vector times the softmax weights).

    ``scale`` and ``offset`` turn the highest passage score of a text into the log-odds of the text.
    """

    gram_scores: np.ndarray
    scale: float = 1.0
    offset: float = 0.0

    def worst_passage(self, text: str | None) -> float:
        """The highest mean word score over half-overlapping passages; minus infinity without words."""
        ids, owners, n = subwords(text)
        if not n:
            return -np.inf
        words = np.bincount(owners, self.gram_scores[ids], n) / np.maximum(np.bincount(owners, minlength=n), 1)
        sums = np.concatenate([[0.0], np.cumsum(words)])
        size = min(PASSAGE_WORDS, n)
        starts = np.append(np.arange(0, n - size, PASSAGE_WORDS // 2), n - size)
        return float((sums[starts + size] - sums[starts]).max() / size)

    def probability(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.worst_passage(text) + self.offset, -500, 500))))


def train(
    texts: list[str], labels: list[int], dim: int = 4, epochs: int = 6, least_steps: int = 400, batch: int = 1024, rate: float = 0.5, seed: int = 7
) -> ToxicityModel:
    """Fit vectors and softmax with Adagrad steps over passages, then the scale of whole texts.

    All passages of a text take part. Every fifth text is left to the scale. Few passages are seen more often, for
    ``least_steps`` steps. With texts of one class only, every text scores near 0.
    """
    rng = np.random.default_rng(seed)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 1.0, -10.0)
    grams, shares, targets = [], [], []
    for k, (text, label) in enumerate(zip(texts, labels, strict=True)):
        if k % 5 == 0:
            continue
        ids, owners, n = subwords(text)
        per_word = np.maximum(np.bincount(owners, minlength=n), 1)
        passages = -(-n // PASSAGE_WORDS)
        order = np.argsort(owners // PASSAGE_WORDS, kind="stable")
        ids, owners = ids[order], owners[order]
        sizes = np.minimum(PASSAGE_WORDS, n - owners // PASSAGE_WORDS * PASSAGE_WORDS)
        ends = np.searchsorted(owners // PASSAGE_WORDS, np.arange(1, passages))
        grams += np.split(ids.astype(np.int32), ends) if passages else []
        shares += np.split((1 / (per_word[owners] * sizes)).astype(np.float32), ends) if passages else []
        targets += [label] * passages
    y = np.array(targets, float)
    vectors, weights, bias = rng.normal(0, 0.1, (dim, BUCKETS)), rng.normal(0, 0.1, (dim, 2)), np.zeros(2)
    seen_v, seen_w, seen_b = np.full(vectors.shape, 1e-8), np.full(weights.shape, 1e-8), np.full(2, 1e-8)
    for _ in range(max(epochs, -(-least_steps * batch // max(len(y), 1)))):
        order = rng.permutation(len(y))
        for at in range(0, len(order), batch):
            pick = order[at : at + batch]
            ids, share = np.concatenate([grams[i] for i in pick]), np.concatenate([shares[i] for i in pick])
            owner = np.repeat(np.arange(len(pick)), [len(grams[i]) for i in pick])
            mean = np.stack([np.bincount(owner, v[ids] * share, len(pick)) for v in vectors], 1)
            logits = mean @ weights + bias
            p = np.exp(logits - logits.max(1)[:, None])
            error = (p / p.sum(1)[:, None] - np.stack([1 - y[pick], y[pick]], 1)) / len(pick)
            to_mean = error @ weights.T
            for values, seen, grad in (
                (vectors, seen_v, np.stack([np.bincount(ids, share * g[owner], BUCKETS) for g in to_mean.T])),
                (weights, seen_w, mean.T @ error),
                (bias, seen_b, error.sum(0)),
            ):
                seen += grad**2
                values -= rate * grad / np.sqrt(seen)
    model = ToxicityModel(((weights[:, 1] - weights[:, 0]) @ vectors).astype(np.float32))
    return calibrated(model, texts[::5], labels[::5])


def calibrated(model: ToxicityModel, texts: list[str], labels: list[int], steps: int = 50) -> ToxicityModel:
    """Logistic regression of the label on the worst passage's score, by Newton steps with a small ridge.

    A class that is rarer by some factor weighs more by its square root, so that toxic texts are not given up for a few
    false alarms less.
    """
    worst = np.array([model.worst_passage(t) for t in texts])
    known = np.isfinite(worst)
    x, y = worst[known], np.array(labels, float)[known]
    if len(set(y)) < 2:
        return model
    middle, spread = x.mean(), x.std() or 1.0
    inputs = np.stack([(x - middle) / spread, np.ones(len(x))], 1)
    w = np.zeros(2)
    weight = np.where(y == 1, np.sqrt((1 - y.mean()) / y.mean()), 1.0)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
        w -= np.linalg.solve(inputs.T @ (inputs * (weight * p * (1 - p))[:, None]) + 0.05 * np.eye(2), inputs.T @ (weight * (p - y)) + 0.05 * w)
    return ToxicityModel(model.gram_scores, max(float(w[0] / spread), 1e-9), float(w[1] - w[0] * middle / spread))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that the text is toxic; 0 for a null or blank text."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series([model.probability(t) for t in column], dtype=float)

    return score(text)


def fit(documents: DataFrame, labels: DataFrame, max_texts: int = 2000) -> ToxicityModel:
    """Train on at most ``max_texts`` labelled documents of each class outside the held-out fifth.

    One task trains, so that the driver holds only the finished model. Without labelled documents every text scores
    near 0.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *batches]).sort_values(["doc_id", "text"])
        model = train(sample["text"].tolist(), sample["label"].astype(int).tolist())
        yield pd.DataFrame({"gram_scores": [model.gram_scores], "scale": [model.scale], "offset": [model.offset]})

    sample = labelled_rows(documents, labels, "toxic", max_texts).repartition(1)
    learnt = sample.mapInPandas(learn, "gram_scores array<float>, scale double, offset double").first()
    return ToxicityModel(np.array(learnt["gram_scores"], np.float32), learnt["scale"], learnt["offset"]) if learnt else train([], [])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity: ``score``, ``predicted`` (score of at least one half) and whether it was held out."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(F.col("text"), fit(documents, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
