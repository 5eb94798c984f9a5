"""Pack tokenized documents into as few sequences as possible, cutting only texts that must be.

Pieces of equal length are interchangeable, so the plan needs no more than the number of pieces of
each length: `capacity` numbers, however large the corpus is. The plan fills gaps exactly, with
one, two or three lengths that add up to them, and falls back to the best fit. It names recipes
(lengths that share a sequence) and how often each is used. Spark then numbers the pieces of each
length over the whole corpus, and the number of a piece gives its sequence and place.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.llm.common import by_bytes, id_and_text, map_batches, stored
from reelmetrics.llm.encoding import encoder, read_definition


class Fillers:
    """Combinations of up to three available lengths, by their sum.

    `left` counts the pieces of each length and only ever falls. So a sum found to have no
    combination never gets one again, and a known combination serves until it runs out.
    """

    def __init__(self, left: np.ndarray):
        self.left = left
        self._known: dict[tuple[int, int], tuple[int, ...] | None] = {}

    def _search(self, parts: int, total: int) -> tuple[int, ...] | None:
        if parts == 1:
            return (total,) if self.left[total] else None
        # Longest member first: short pieces fit later gaps more easily.
        for long in np.flatnonzero(self.left[:total]).tolist()[::-1]:
            if parts * long < total:
                return None
            rest = self.find(parts - 1, total - long)
            if rest and self._there((long, *rest)):
                return long, *rest
        return None

    def _there(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[n] >= lengths.count(n) for n in lengths)

    def find(self, parts: int, total: int) -> tuple[int, ...] | None:
        """`parts` available lengths that add up to `total`, if there are any."""
        key = parts, total
        if key not in self._known or (self._known[key] and not self._there(self._known[key])):
            self._known[key] = self._search(parts, total)
        return self._known[key]

    def exact(self, gap: int) -> tuple[int, ...] | None:
        return next((found for parts in (1, 2, 3) if (found := self.find(parts, gap))), None)


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """(times, lengths): how often each recipe is used. `counts` holds the number of pieces of
    each length from 0 to `capacity`; every piece is used once. The longest pieces come first."""
    left = counts.astype(np.int64).copy()
    fillers, plan = Fillers(left), []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            recipe, gap = [longest], capacity - longest
            while gap:
                more = fillers.exact(gap)
                if more is None:
                    fitting = np.flatnonzero(left[:gap + 1])
                    if not len(fitting):
                        break
                    more = (int(fitting[-1]),)
                for n in more:
                    left[n] -= 1
                recipe += more
                gap -= sum(more)
            used = Counter(recipe)
            again = min(int(left[n]) // k for n, k in used.items())
            for n, k in used.items():
                left[n] -= again * k
            plan.append((again + 1, recipe))
    return plan


class Places:
    """Sequence and offset of the k-th piece of a length, under a plan."""

    def __init__(self, plan: list[tuple[int, list[int]]], capacity: int):
        taken = np.zeros(capacity + 1, np.int64)
        rows, sequence = [], 0
        for times, recipe in plan:
            offset = 0
            for n in recipe:
                rows.append((n, int(taken[n]), sequence, offset))
                taken[n] += times
                offset += n
            sequence += times
        rows.sort()
        self._length, self._from, self._sequence, self._offset = (
            np.array(column, np.int64) for column in (zip(*rows) if rows else [()] * 4))
        self._begin = np.searchsorted(self._length, np.arange(capacity + 2))

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.empty(len(length), np.int64)
        for n in np.unique(length):
            begin, end = self._begin[n], self._begin[n + 1]
            mine = length == n
            at[mine] = begin + np.searchsorted(self._from[begin:end], number[mine], "right") - 1
        return self._sequence[at] + number - self._from[at], self._offset[at]


def _numbered_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's pieces, with the task that cut each and its number among the pieces of
    the same length there."""
    definition = read_definition(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = ["piece", "start", "length", "ids_crc32", "task", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64).tolist()
        for batch in batches:
            for some in by_bytes(batch):
                row, out = [], []
                for i, ids in enumerate(encoder(definition).ids(some.column("text").to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    # Whole pieces stand at the end, so the first one may be shorter.
                    edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        row.append(i)
                        out.append((piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), task, seen[b - a]))
                        seen[b - a] += 1
                columns = zip(*out) if out else [()] * len(numbers)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id").take(pa.array(row, pa.int64())),
                     *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *numbers])

    return docs.mapInArrow(cut, f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in numbers))


def pack_whole_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document, with `end_id` after it, into sequences of at most `capacity` tokens.

    Only documents longer than a sequence are cut: into whole sequences, but for the first piece.
    The result has one row per piece: doc_id, piece (from 0), start (tokens of the document before
    it), length, ids_crc32, sequence_id (from 0) and offset in the sequence. A null or empty text
    is one piece with the end token alone. Repeated rows are packed each, and null ids are kept.
    """
    pieces = stored(_numbered_pieces(id_and_text(docs, id_col, text_col), tokenizer, capacity,
                                     end_id), "numbered-pieces")
    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "length-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # capacity rows at most
        counts[r.length] = r.n
    places = Places(packing_plan(counts, capacity), capacity)

    earlier = (Window.partitionBy("length").orderBy("task")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batch: pa.RecordBatch) -> dict:
        sequence, offset = places.of(batch.column("length").to_numpy(), batch.column("number").to_numpy())
        return {c: batch.column(c) for c in kept} | {"sequence_id": sequence, "offset": offset}

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return map_batches(numbered, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                 "sequence_id bigint, offset bigint", place, column=None)


def tightly_packed_sequences(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in as few sequences of 1024 tokens as can be found, one row per piece."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_whole_documents(tables.load(spark, sf_dir, "documents"), path)
