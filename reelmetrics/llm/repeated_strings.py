"""Remove long byte strings that occur more than once in a corpus.

This is prefix doubling over a sparse suffix array. Positions get ranks, here hashes, by the
string that starts there. Spark brings equal ranks together, a position whose rank is unique
drops out, and the others are ranked again by longer strings until these reach the threshold:

1. Positions sampled about every 100 bytes, ranked by half the threshold. Texts in which all
   are unique hold no repeated string.
2. In the other texts, positions sampled more closely and ranked by most of the threshold. Each
   stands for the run of string starts next to it. If the run's whole stretch occurs twice, so
   does each of its strings.
3. Single starts of the runs that are still open, ranked by strings of full length.

The samples depend only on the bytes around them: equal strings have equal samples.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.llm.common import having_key, id_and_text, map_batches, stored

GRAM = 16
COARSE, FINE = 200, 64  # string starts among which one sample is taken; FINE fits a long's bits
BLOCK = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.array([xxhash.xxh64_intdigest(bytes([i])) | 1 for i in range(256)], np.uint64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK + 4096, base % 2**64, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


class Strings:
    """Hashes of any substring of a block of bytes, from running sums."""

    def __init__(self, data: bytes):
        values = _BYTES[np.frombuffer(data, np.uint8)] * _UP[:len(data)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        self.size = len(data)

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self._sums[end] - self._sums[begin]) * _DOWN[begin]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def blocks(data: bytes, length: int) -> Iterator[tuple[int, Strings]]:
    """(offset, strings) of overlapping parts of a long text; each start lies in one part."""
    for at in range(0, len(data) - length + 1, BLOCK):
        yield at, Strings(data[at:at + BLOCK + length - 1])


def runs(strings: Strings, length: int, width: int) -> tuple[np.ndarray, ...]:
    """(first start, last start, sample) of the runs of string starts that share a sample: the
    place of the least hash among the `width` short strings from the start on."""
    at = np.arange(strings.size - GRAM + 1)
    marked = (strings.hashes(at, at + GRAM) & ~_PLACE) | at.astype(np.uint64)
    sample = (_least(marked, width)[:strings.size - length + 1] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], sample[1:] != sample[:-1]]))
    return first, np.concatenate([first[1:], [len(sample)]]) - 1, sample[first]


def _key(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - 2**63


def _signed(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)


def _first_ranks(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, key (hash of the text), n_bytes, sha256, and the ranks of the coarse samples."""
    def work(batch: pa.RecordBatch) -> dict:
        out = {"key": [], "n_bytes": [], "sha256": [], "ranks": []}
        for text in batch.column("text").to_pylist():
            data = text.encode()
            ranks = []
            for _, strings in blocks(data, length):
                _, _, sample = runs(strings, length, COARSE)
                ranks.append(strings.hashes(sample, sample + length - COARSE - GRAM + 1))
            for name, value in zip(out, (_key(data), len(data), hashlib.sha256(data).digest(),
                                         _signed(ranks))):
                out[name].append(value)
        return {"doc_id": batch.column("doc_id"), **out}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, f"doc_id {kind}, key bigint, n_bytes bigint, sha256 binary, "
                             "ranks array<bigint>", work)


def _second_ranks(texts: DataFrame, length: int) -> DataFrame:
    """One row for each run of starts: core (rank of its sample), stretch (rank of all its
    strings together), key, first (start) and count (of starts)."""
    def work(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {n: [] for n in ("core", "stretch", "key", "first", "count")}
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            for offset, strings in blocks(text.encode(), length):
                first, last, sample = runs(strings, length, FINE)
                # The place of the sample in the stretch belongs to the stretch.
                place = (sample - first).astype(np.uint64) * np.uint64(_BASE)
                for name, value in zip(out, (
                        strings.hashes(sample, sample + length - FINE - GRAM + 1).view(np.int64),
                        (strings.hashes(first, last + length) ^ place).view(np.int64),
                        np.full(len(first), key), first + offset, last - first + 1)):
                    out[name].append(value)
        return {n: np.concatenate([np.empty(0, np.int64), *v]) for n, v in out.items()}

    return map_batches(texts, "core bigint, stretch bigint, key bigint, first bigint, count bigint",
                       work)


def _last_ranks(texts: DataFrame, length: int) -> DataFrame:
    """One row for each start of the runs listed with a text: rank, key, first, bit (of the start
    in its run) and open."""
    def work(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {n: [] for n in ("rank", "key", "first", "bit", "open")}
        for key, text, listed in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "runs"))):
            data = text.encode()
            for run in listed:
                begin, count = run["first"], run["count"]
                strings = Strings(data[begin:begin + count + length - 1])
                starts = np.arange(count)
                for name, value in zip(out, (
                        strings.hashes(starts, starts + length).view(np.int64),
                        np.full(count, key), np.full(count, begin),
                        (np.uint64(1) << starts.astype(np.uint64)).view(np.int64),
                        np.full(count, run["open"]))):
                    out[name].append(value)
        return {n: np.concatenate(v) if v else [] for n, v in out.items()}

    return map_batches(texts, "rank bigint, key bigint, first bigint, bit bigint, open int", work)


def kept_parts(size: int, unique: list[tuple[int, int]], length: int) -> np.ndarray:
    """The parts (begin, end) that remain of a text of `size` bytes whose string starts all repeat
    but for the `unique` ones, given as first start and bits of the starts from there."""
    repeated = np.ones(max(size - length + 1, 0), np.int64)
    for first, bits in unique:
        mask = np.unpackbits(np.array([bits], "<i8").view(np.uint8), bitorder="little")
        end = min(first + 64, len(repeated))
        repeated[first:end][mask[:end - first] == 1] = 0
    edges = np.zeros(size + 1, np.int64)
    edges[:len(repeated)] += repeated
    edges[length:length + len(repeated)] -= repeated
    kept = np.concatenate([[0], (np.cumsum(edges)[:size] == 0).astype(np.int8), [0]])
    return np.flatnonzero(np.diff(kept)).reshape(-1, 2)


def remove_repeated(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that starts at least twice in the
    corpus, be it in the same text; all occurrences go.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and kept_text for
    every row; kept_text is null where nothing was removed, and drops broken characters at cuts.
    Null and empty texts, and those shorter than `length`, keep all. Of repeated rows whose text
    is long enough nothing remains. `length` is at least COARSE + 2 * GRAM.
    """
    docs = id_and_text(docs, id_col, text_col)
    table = stored(_first_ranks(docs, length), "first-ranks")
    texts = table.groupBy("key").agg(F.count("*").alias("copies"),
                                     F.first(F.size("ranks")).alias("samples"))
    alone = (table.dropDuplicates(["key"]).select("key", F.explode("ranks").alias("rank"))
             .groupBy("rank").agg(F.count("*").alias("n"), F.min("key").alias("key"))
             .where("n = 1").groupBy("key").agg(F.count("*").alias("alone")))
    shared = stored(texts.join(alone, "key", "left")
                    .where(F.coalesce("alone", F.lit(0)) < F.col("samples")).select("key"), "shared")
    hashed = map_batches(docs, "key bigint, text string", lambda batch: {
        "key": [_key(t.encode()) for t in batch.column("text").to_pylist()],
        "text": batch.column("text")})
    left = stored(having_key(hashed, shared, "key").dropDuplicates(["key"]), "shared-texts")

    places = stored(_second_ranks(left, length).groupBy("stretch").agg(
        F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("core", "key", "first", "count"))),
        "second-ranks")
    open_cores = places.groupBy("core").agg(F.count("*").alias("stretches"),
                                            F.min("n").alias("least")).where("stretches > 1 and least = 1")
    tested = stored(places.join(open_cores, "core", "left_semi").select(
        "key", "first", "count", (F.col("n") == 1).cast("int").alias("open")), "open-runs")
    listed = tested.groupBy("key").agg(F.collect_list(F.struct("first", "count", "open")).alias("runs"))
    unique = (_last_ranks(left.join(listed, "key"), length).groupBy("rank")
              .agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("key", "first", "bit", "open")))
              .where("n = 1 and open = 1").groupBy("key", "first").agg(F.bit_or("bit").alias("bits")))
    closed = (places.where("n = 1").join(tested.where("open = 1").select("key", "first"),
                                         ["key", "first"], "left_anti")
              .select("key", "first", F.expr(
                  "shiftrightunsigned(-1L, 64 - cast(count as int))").alias("bits")))
    gone = (unique.unionByName(closed).groupBy("key")
            .agg(F.collect_list(F.struct("first", "bits")).alias("unique")))

    def cut(batch: pa.RecordBatch) -> dict:
        out = {n: [] for n in ("n_kept", "spans", "kept", "kept_text")}
        for text, unique_starts in zip(*(batch.column(c).to_pylist() for c in ("text", "unique"))):
            data = text.encode()
            parts = kept_parts(len(data), [(u["first"], u["bits"]) for u in unique_starts or []], length)
            rest = b"".join(data[a:b] for a, b in parts)
            gaps = np.concatenate([[0], parts.ravel(), [len(data)]]).reshape(-1, 2)
            for name, value in zip(out, (len(rest), int((gaps[:, 1] > gaps[:, 0]).sum()),
                                         hashlib.sha256(rest).digest(), rest.decode(errors="ignore"))):
                out[name].append(value)
        return {"key": batch.column("key"), **out}

    results = map_batches(left.join(gone, "key", "left"), "key bigint, n_kept bigint, spans bigint, "
                          "kept binary, kept_text string", cut)
    copied = texts.where("copies > 1").select("key", F.lit(True).alias("copied"))
    whole = F.coalesce("copied", F.lit(False)) & (F.col("n_bytes") >= length)
    cuts = F.col("spans").isNotNull() & (F.col("spans") > 0)
    return (table.drop("ranks").join(copied, "key", "left").join(results, "key", "left").select(
        "doc_id", "n_bytes",
        F.when(whole, F.col("n_bytes")).when(cuts, F.col("n_bytes") - F.col("n_kept"))
        .otherwise(0).alias("n_removed"),
        F.when(whole, 1).when(cuts, F.col("spans")).otherwise(0).cast("long").alias("n_spans"),
        F.lower(F.hex(F.when(whole, F.lit(hashlib.sha256(b"").digest())).when(cuts, F.col("kept"))
                      .otherwise(F.col("sha256")))).alias("kept_sha256"),
        F.when(whole, "").when(cuts, F.col("kept_text")).alias("kept_text")))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of all documents without the 400-byte strings that repeat. kept_text is null for
    documents that stay as they are."""
    return remove_repeated(tables.load(spark, sf_dir, "documents"))
