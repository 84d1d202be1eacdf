"""A text quality classifier on random-indexing word vectors.

Each word gets a sparse random index vector; its word vector is the sum of the
index vectors of the words around it in a training sample.  A document is the
mean of its word vectors.  A two-layer network turns that into a probability,
which a temperature fitted on rows the network has not seen calibrates.

The model is fitted on a bounded sample of labelled documents (max_training_docs);
every document is scored on its whole text.  Only texts are inputs of a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import documents

MAX_TRAINING_DOCS = 4_000
THRESHOLD = 0.3
_TOKENS = re.compile(r"\w+|[^\w\s]")
# Stand-ins: for rare words, for a word said again within two tokens, for no words.
_RARE, _RARE_UPPER, _AGAIN, _EMPTY = "<rare>", "<RARE>", "<again>", "<empty>"


def held_out(doc_id: Column) -> Column:
    """Every fifth document, by the CRC-32 of its id as text, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _index_vector(word: str, size: int) -> np.ndarray:
    """A vector of eight entries of +1 or -1 that the word alone decides."""
    draw = np.random.default_rng(crc32(word.encode("utf-8", "surrogatepass")))
    vector = np.zeros(size, np.float32)
    vector[draw.choice(size, 8, replace=False)] = draw.choice([-1, 1], 8)
    return vector


@dataclass
class QualityModel:
    words: dict[str, int]
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def word_ids(self, text: str) -> list[int]:
        known, rare, upper = self.words.get, self.words[_RARE], self.words[_RARE_UPPER]
        tokens = _TOKENS.findall(text)
        ids = [known(w, -1) for w in tokens]
        if -1 in ids:
            ids = [i if i >= 0 else upper if len(w) > 1 and w.isupper() else rare
                   for i, w in zip(ids, tokens)]
        again = self.words[_AGAIN]
        for i, (a, b, c) in enumerate(zip(tokens, tokens[1:], tokens[2:]), 2):
            if c == b or c == a:
                ids[i] = again
        return ids or [self.words[_EMPTY]]

    def pool(self, texts: list[str]) -> np.ndarray:
        return np.stack([self.vectors[self.word_ids(t)].mean(axis=0, dtype=np.float64) for t in texts])

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.centre) / self.spread @ w1 + b1) @ w2 + b2

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is of good quality."""
        return _sigmoid(self.logits(self.pool(texts)) / self.temperature) if texts else np.empty(0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(texts: list[str], labels: list[int], size: int = 64, hidden: int = 16, window: int = 2,
          max_words: int = 20_000, steps: int = 400) -> QualityModel:
    """Fit word vectors, network and temperature; the result depends only on the input.

    With no texts, or labels of one kind only, the scores are the share of good
    texts (one half without any).
    """
    tokens = [_TOKENS.findall(t) for t in texts]
    counts = Counter(w for doc in tokens for w in doc)
    frequent = sorted((w for w, n in counts.items() if n >= 5), key=lambda w: (-counts[w], w))
    words = {w: i for i, w in enumerate([_RARE, _RARE_UPPER, _AGAIN, _EMPTY, *frequent[:max_words]])}
    index = np.stack([_index_vector(w, size) for w in words])
    model = QualityModel(words, index, np.zeros(size), np.ones(size), [])

    contexts = np.zeros_like(index)
    for text in texts:
        ids = np.array(model.word_ids(text))
        for step in range(1, window + 1):
            np.add.at(contexts, ids[step:], index[ids[:-step]])
            np.add.at(contexts, ids[:-step], index[ids[step:]])
    length = np.linalg.norm(contexts, axis=1, keepdims=True)
    model.vectors = (index / np.sqrt(8) + contexts / np.maximum(length, 1)).astype(np.float32)

    y = np.asarray(labels, float)
    prior = min(max(y.mean(), 0.01), 0.99) if len(y) else 0.5
    draw = np.random.default_rng(7)
    layers = [draw.normal(0, size ** -0.5, (size, hidden)), np.zeros(hidden),
              np.zeros(hidden), np.array(np.log(prior / (1 - prior)))]
    model.layers = layers
    if len(set(labels)) < 2:
        return model

    pooled = model.pool(texts)
    model.centre, model.spread = pooled.mean(axis=0), pooled.std(axis=0) + 1e-6
    layers[2] = draw.normal(0, hidden ** -0.5, hidden)
    calibrating = np.arange(len(y)) % 5 == 0
    x, t = ((pooled - model.centre) / model.spread)[~calibrating], y[~calibrating]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = layers
        inner = np.tanh(x @ w1 + b1)
        error = (_sigmoid(inner @ w2 + b2) - t) / len(t)
        back = np.outer(error, w2) * (1 - inner ** 2)
        slopes = [x.T @ back + 1e-3 * w1, back.sum(axis=0), inner.T @ error + 1e-3 * w2, error.sum()]
        for n, slope in enumerate(slopes):  # Adam
            first, second = moments[n]
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
            moments[n] = first, second
            layers[n] = layers[n] - 0.02 * (first / (1 - 0.9 ** step)) / (
                np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    unseen, truth = model.logits(pooled[calibrating]), y[calibrating]
    grid = np.geomspace(0.25, 8, 61)
    model.temperature = float(min(grid, key=lambda c: np.logaddexp(0, (1 - 2 * truth) * unseen / c).sum()))
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame,
                      max_training_docs: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Train on labelled documents that are not held out.

    If there are more than *max_training_docs*, those whose ids have the smallest
    hashes are taken.  Rows without a label or an id are not learnt from; of
    several labels for one id the lowest counts.
    """
    usable = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_docs)
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .orderBy("doc_id", "text").limit(max_training_docs).collect())
    return train([r["text"] or "" for r in rows], [int(r["quality"]) for r in rows])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text is of good quality; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.fillna("").tolist()), dtype="float64")

    return score(text)


def scored_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: held_out, score, and predicted (1 from *threshold* on)."""
    model = fit_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"),
                         quality_score(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the classifier does not reject, with their own columns."""
    model = fit_quality_model(docs, labels)
    return docs.where(quality_score(docs["text"], model) >= threshold)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return scored_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
