"""Quality scores from gradient-boosted trees over document statistics."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.llm.common import id_and_text, map_batches
from reelmetrics.llm.labelled import remainder, training_sample

BINS, DEPTH, TREES, RATE, RIDGE = 64, 4, 80, 0.15, 1.0

# Byte classes whose shares are inputs: lower case, upper case, digits, space, line ends,
# sentence marks, exclamation and question marks, brackets and bars, other marks, beyond ASCII.
_CLASSES = np.full(256, 8, np.uint8)
for _number, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                    b"0123456789", b" \t", b"\r\n", b".,;:'\"-", b"!?",
                                    b"|()[]{}<>/\\")):
    _CLASSES[list(_members)] = _number
_CLASSES[128:] = 9


def statistics(text: str) -> list[float]:
    """Shares of byte classes, repetition of words and lines, lengths."""
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(_CLASSES[data], minlength=10) / max(len(data), 1)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    return [*shares, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            sum(map(len, words)) / n, len(set(lines)) / len(lines), len(text) / len(lines),
            np.log1p(len(words))]


@dataclass
class BoostedTrees:
    """All trees as arrays: node i has children 2i+1 and 2i+2; leaves follow the last level."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of `x`, walking all trees level by level."""
        rows = np.arange(len(x))[:, None]
        trees = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(x), len(self.feature)), np.int64)
        for _ in range(DEPTH if len(self.feature) else 0):
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.base + self.leaf[trees, node - (2 ** DEPTH - 1)].sum(axis=1) \
            if len(self.feature) else np.full(len(x), self.base)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES) -> BoostedTrees:
    """Boost trees of fixed depth on the logistic loss. Values are first put into at most BINS
    bins; each level then needs only the sums of gradients by node, feature and bin. With fewer
    than two classes there are no trees, only the share of label 1."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    none = np.zeros((0, 2 ** DEPTH - 1))
    if len(set(y.tolist())) < 2:
        return BoostedTrees(none.astype(int), none, np.zeros((0, 2 ** DEPTH)), base)
    count = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(count)]
    binned = np.column_stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)])
    # A bin holds the values up to its edge, so "bin > b" is "value > edge b".
    limits = np.full((count, BINS), np.inf)
    for f, e in enumerate(edges):
        limits[f, :len(e)] = e
    features, thresholds, leaves = [], [], []
    margin = np.full(len(y), base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(2 ** DEPTH - 1, int), np.full(2 ** DEPTH - 1, np.inf)
        for level in range(DEPTH):
            width = 2 ** level
            cell = ((node[:, None] * count + np.arange(count)) * BINS + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, count), width * count * BINS)
                    .reshape(width, count, BINS).cumsum(axis=2) for v in (gradient, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + RIDGE) + (all_g - g) ** 2 / (all_h - h + RIDGE)
                    - all_g ** 2 / (all_h + RIDGE))
            best = gain.reshape(width, -1).argmax(axis=1)
            f, b = best // BINS, best % BINS
            at = 2 ** level - 1 + np.arange(width)
            feature[at], threshold[at] = f, limits[f, b]
            node = 2 * node + (x[np.arange(len(y)), f[node]] > limits[f, b][node])
        sums = [np.bincount(node, v, 2 ** DEPTH) for v in (gradient, weight)]
        leaf = RATE * sums[0] / (sums[1] + RIDGE)
        margin += leaf[node]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return BoostedTrees(np.array(features), np.array(thresholds), np.array(leaves), base)


def fit_quality(sample: pd.DataFrame, shift: float = 0.0) -> BoostedTrees:
    """Train on (text, label) rows. `shift` is added to the log odds of every score, for samples
    that hold the classes in other shares than the documents do; it needs rows of both classes."""
    x = np.array([statistics(t) for t in sample["text"]])
    model = fit_trees(x, sample["label"].to_numpy(float))
    if len(model.feature):
        model.base += shift
    return model


def score_quality(docs: DataFrame, model: BoostedTrees, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row, 0 to 1. Null texts are scored as empty ones, whose
    statistics are zero; repeated rows are scored each."""
    def score(batch: pa.RecordBatch) -> dict:
        x = np.array([statistics(t) for t in batch.column("text").to_pylist()])
        return {"doc_id": batch.column("doc_id"), "score": model.predict(x)}

    docs = id_and_text(docs, id_col, text_col)
    return map_batches(docs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                             "score double", score)


def quality_scores(spark: SparkSession, sf_dir: str, per_class: int = 10_000) -> DataFrame:
    """Quality of every document, learned from at most `per_class` labelled documents of each
    class among two thirds of the ids. Scores are probabilities at the shares that the classes
    have among all labels there."""
    docs = tables.load(spark, sf_dir, "documents")
    sample = training_sample(id_and_text(docs), tables.load(spark, sf_dir, "labels"), "quality",
                             remainder("doc_id", 3) != 1, per_class)
    scores = score_quality(docs, fit_quality(*sample))
    return scores.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
