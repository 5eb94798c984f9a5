"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on what sets toxic text apart.
Each word of a text is compressed as a small window of its own, with the ordinary dictionary and
with both. A window that the toxic dictionary makes shorter counts as toxic by the bytes saved,
and a logistic curve turns the savings of a text into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.llm.common import id_and_text, map_batches
from reelmetrics.llm.labelled import remainder, training_sample

ORDINARY_BYTES, TOXIC_BYTES = 65_536, 8_192
WINDOW_BYTES = 64
KEPT_WINDOWS = 1_000_000
REFINEMENTS = 3
# Follows every window: zstandard looks for no matches in the last bytes of its input.
TAIL = b"qzjxkvwyqzjxkvwy0123456789"


def windows(text: str) -> set[bytes]:
    """The distinct words of a text; longer ones in overlapping parts of WINDOW_BYTES."""
    found = set(text.lower().encode().split())
    long = [w for w in found if len(w) > WINDOW_BYTES]
    for word in long:
        found.discard(word)
        found.update(word[i:i + WINDOW_BYTES] for i in range(0, len(word), WINDOW_BYTES // 2))
    return found


def _train(texts: list[tuple[bytes, ...]], size: int) -> bytes:
    """Dictionary content for these texts; what is too little to train on is used as it is."""
    samples = [b" " + b" ".join(sorted(t)) + b" " for t in texts if t]
    if sum(map(len, samples)) > 10 * size and len(samples) > 10:
        return zstandard.train_dictionary(size, samples, k=16, d=6).as_bytes()
    return b"".join(samples)[-size:]


class Lengths(dict):
    """Bytes that the toxic dictionary saves on a window, by window."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        super().__init__()
        self._plain, self._both = self._with(ordinary), self._with(toxic + ordinary)

    @staticmethod
    def _with(content: bytes):
        settings = zstandard.ZstdCompressionParameters(
            window_log=18, hash_log=17, chain_log=17, search_log=9, min_match=4,
            target_length=64, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False,
            write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        dictionary = zstandard.ZstdCompressionDict(
            content + TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress

    def __missing__(self, window: bytes) -> int:
        framed = b" " + window + b" " + TAIL
        saved = len(self._plain(framed)) - len(self._both(framed))
        if len(self) < KEPT_WINDOWS:
            self[window] = saved
        return saved


def _savings(found: Collection[bytes], lengths: Lengths) -> list[float]:
    """Inputs of the logistic curve: the largest saving, the three largest, and all of them for
    the number of windows."""
    saved = sorted((s for s in map(lengths.__getitem__, found) if s > 0), reverse=True)
    return [saved[0] if saved else 0.0, float(sum(saved[:3])) ** 0.5,
            sum(saved) / max(len(found), 1) ** 0.5]


def _logistic(x: np.ndarray, y: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last one is the offset."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([strength] * (x.shape[1] - 1) + [1e-6])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge,
                               x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def fit_toxicity(sample: pd.DataFrame, shift: float = 0.0) -> ToxicityModel:
    """Train on (doc_id, text, label) rows. Two thirds of them make the dictionaries and the
    rest, which those have not seen, the curve. `shift` is added to the log odds of every score, for
    samples that hold the classes in other shares than the documents do. With fewer than two
    classes every score is the share of label 1, or 0.5 without rows."""
    # One object for each distinct window keeps the sample small on the driver.
    known: dict[bytes, bytes] = {}
    texts = [tuple(known.setdefault(w, w) for w in sorted(windows(t))) for t in sample["text"]]
    y = sample["label"].to_numpy(float)
    if len(set(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
        return ToxicityModel(b"", b"", np.array([0, 0, 0, np.log(share / (1 - share))]))
    part = np.zeros(len(y), int)
    for label in (0, 1):
        part[y == label] = np.arange((y == label).sum()) % 3
    learn = part > 0 if min((part[y == k] == 0).sum() for k in (0, 1)) > 2 else part >= 0
    groups = [[t for t, use, v in zip(texts, learn, y) if use and v == k] for k in (0, 1)]
    ordinary, toxic = (_train(g, n) for g, n in zip(groups, (ORDINARY_BYTES, TOXIC_BYTES)))
    for _ in range(REFINEMENTS):
        # Keep what shortens toxic texts far more often than ordinary ones, frequent words last.
        lengths = Lengths(ordinary, toxic)
        plain, marked = (Counter(w for t in g for w in t if lengths[w] > 0) for g in groups)
        kept = [w for w, n in marked.items() if n >= 3
                and n / len(groups[1]) > 4 * plain[w] / len(groups[0])]
        if not kept:
            break
        toxic = (b" " + b" ".join(sorted(kept, key=lambda w: (marked[w], w))) + b" ")[-TOXIC_BYTES:]
    lengths = Lengths(ordinary, toxic)
    rest = ~learn if (~learn).any() else learn
    x = np.array([_savings(t, lengths) for t, use in zip(texts, rest) if use])
    weights = _logistic(x, y[rest])
    weights[-1] += shift
    return ToxicityModel(ordinary, toxic, weights)


_lengths: dict[int, Lengths] = {}


def scorer(model: ToxicityModel) -> Callable[[list[str | None]], np.ndarray]:
    """A function from texts to scores, for use in tasks."""
    key = hash((model.ordinary, model.toxic))

    def score(texts: list[str | None]) -> np.ndarray:
        if key not in _lengths:
            _lengths.clear()
            _lengths[key] = Lengths(model.ordinary, model.toxic)
        x = np.array([_savings(windows(t or ""), _lengths[key]) for t in texts]).reshape(-1, 3)
        z = x @ model.weights[:-1] + model.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row, 0 to 1. Null and empty texts have no windows and get the
    curve's lowest value; repeated rows are scored each."""
    score_texts = scorer(model)

    def score(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"),
                "score": score_texts(batch.column("text").to_pylist())}

    docs = id_and_text(docs, id_col, text_col)
    return map_batches(docs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                             "score double", score)


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = 8_000) -> ToxicityModel:
    """Fit on at most `per_class` labelled documents of each class, leaving out every fourth. Scores
    are probabilities at the shares that the classes have among all these labels."""
    return fit_toxicity(*training_sample(id_and_text(docs), labels, "toxic",
                                         remainder("doc_id", 4) != 2, per_class))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of the ids."""
    docs = tables.load(spark, sf_dir, "documents")
    scores = score_toxicity(docs, fit_on_labels(docs, tables.load(spark, sf_dir, "labels")))
    return scores.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
