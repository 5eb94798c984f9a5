"""Remove passages of many words that occur more than once in a corpus.

A passage is any run of `size` words. Letter case of A-Z and white space do not count.

1. Each passage is represented by the least hash among the runs of half its length in it. Equal
   passages have the same one, and only every few words bring a new one. Texts in which all are
   unique, and no passage repeats inside, hold no repeated passage.
2. In the other texts, the passages whose sample is shared are compared by a hash of all words.

Only what is unique is sent back to its text, so a passage that is everywhere costs no more rows
than its occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.common import id_and_text, map_batches, stored
from reelmetrics.llm.shingles import mixed, word_hashes, word_places

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each `size` neighbours, in their order."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    span = 1
    while 2 * span <= size:
        values = mixed(values[:-span] * _FACTOR + values[span:])
        span *= 2
    rest = size - span
    return mixed(values[:-rest] * _FACTOR + values[rest:]) if rest else values


def passages(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, sample) of the passage that starts at each word."""
    values = word_hashes(text)
    whole = run_hashes(values, size)
    if not len(whole):
        return whole, whole
    parts = run_hashes(values, (size + 1) // 2)
    return whole, np.lib.stride_tricks.sliding_window_view(parts, size // 2 + 1).min(axis=1)


def _repeats(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once here."""
    _, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[place] > 1


def _unique(rows: DataFrame, column: str) -> DataFrame:
    """(key, alone): by text, the values in the array `column` that only one row has."""
    return (rows.select("key", F.explode(column).alias("value")).groupBy("value")
            .agg(F.count("*").alias("n"), F.first("key").alias("key")).where("n = 1")
            .groupBy("key").agg(F.collect_list("value").alias("alone")))


def remove_passages(docs: DataFrame, size: int = 51, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, kept_text) of the rows that hold a run of `size` words which occurs at least twice
    in the corpus, be it in the same text; all occurrences go, with the blanks inside them.

    Of repeated rows with at least `size` words nothing but blanks remains.
    """
    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sample(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"key": [], "inside": [], "samples": []}
        for text in batch.column("text").to_pylist():
            whole, samples = passages(text, size)
            out["key"].append(xxhash.xxh64_intdigest(text.encode()) - 2**63)
            out["inside"].append(len(np.unique(whole)) < len(whole))
            out["samples"].append(np.unique(samples).view(np.int64))
        return out

    table = stored(map_batches(docs, "key bigint, inside boolean, samples array<bigint>", sample)
                   .where("size(samples) > 0"), "passage-samples")
    alone = F.coalesce("alone", F.array().cast("array<bigint>"))
    # Repeated rows have no unique samples, so each key here keeps one list.
    open_texts = stored(table.join(_unique(table, "samples"), "key", "left")
                        .where(F.col("inside") | (F.size(alone) < F.size("samples")))
                        .select("key", alone.alias("alone")).dropDuplicates(["key"]), "open-texts")
    keyed = map_batches(docs, f"doc_id {kind}, key bigint, text string", lambda batch: {
        "doc_id": batch.column("doc_id"), "text": batch.column("text"),
        "key": [xxhash.xxh64_intdigest(t.encode()) - 2**63 for t in batch.column("text").to_pylist()]})
    texts = stored(keyed.join(open_texts, "key"), "open-passages")

    def compare(batch: pa.RecordBatch) -> dict:
        found = []
        for text, known in zip(*(batch.column(c).to_pylist() for c in ("text", "alone"))):
            whole, samples = passages(text, size)
            shared = ~np.isin(samples, np.array(known, np.int64).view(np.uint64))
            found.append(np.unique(whole[shared]).view(np.int64))
        return {"key": batch.column("key"), "found": found}

    compared = stored(map_batches(texts, "key bigint, found array<bigint>", compare), "passages")

    def cut(batch: pa.RecordBatch) -> dict:
        out = []
        for text, known, single in zip(*(batch.column(c).to_pylist()
                                         for c in ("text", "alone", "single"))):
            whole, samples = passages(text, size)
            unique = (np.isin(samples, np.array(known, np.int64).view(np.uint64))
                      | np.isin(whole, np.array(single or [], np.int64).view(np.uint64)))
            starts = np.flatnonzero(~unique | _repeats(whole))
            out.append(without_runs(text, starts, size) if len(starts) else None)
        return {"doc_id": batch.column("doc_id"), "kept_text": out}

    single = _unique(compared, "found").withColumnRenamed("alone", "single")
    return map_batches(texts.join(single, "key", "left"), f"doc_id {kind}, kept_text string",
                       cut).where("kept_text is not null")


def without_runs(text: str, starts: np.ndarray, size: int) -> str:
    """`text` without the runs of `size` words that start at the words `starts`, in order."""
    places = word_places(text)
    kept, at = [], 0
    for run in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
        kept.append(text[at:places[run[0]][0]])
        at = places[run[-1] + size - 1][1]
    return "".join(kept) + text[at:]
