"""MinHash fingerprints of documents, and near duplicates found with them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.llm.common import by_bytes, id_and_text, map_batches, stored
from reelmetrics.llm.components import connected_components
from reelmetrics.llm.shingles import shingles

HASHES, SHINGLE_WORDS, BAND_ROWS = 128, 5, 4
BAND_PART = 2_000  # members of a band compared with all others by one task
_FACTORS, _OFFSETS = (np.array([xxhash.xxh32_intdigest(name, i) | odd for i in range(HASHES)],
                               np.uint32)[:, None] for name, odd in ((b"factor", 1), (b"offset", 0)))


def signature(found: np.ndarray) -> np.ndarray:
    """The least value of a set of shingles under each of HASHES universal hash functions. The
    empty set has a signature of its own."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    low = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(low), 2048):
        values = _FACTORS * low[None, i:i + 2048]
        values += _OFFSETS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def fingerprint(text: str) -> np.ndarray:
    """16 bits of each value of the signature of a text's five-word shingles."""
    least = signature(shingles(text, SHINGLE_WORDS))
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal places: an estimate of the Jaccard similarity of the shingle sets."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """`text` with its last third replaced by as much of the start of `following`."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def with_next(docs: DataFrame) -> DataFrame:
    """Range-partition documents by falling id so that each part also holds the document after
    its last one: columns part, own (false for that extra document), doc_id and text.

    Each text is shuffled once. The parts' limits and first documents, one for each part, are
    found from the ids alone. The first document of all follows the last one.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    found = docs.select("doc_id").approxQuantile("doc_id", shares, 0.2 / parts) if shares else []
    limits = sorted({int(x) for x in found})
    # Part 0 holds the largest ids; null ids come last.
    below = F.filter(F.lit(limits).cast("array<bigint>"), lambda limit: limit >= F.col("doc_id"))
    part = F.when(F.col("doc_id").isNull(), len(limits)).otherwise(F.size(below))
    firsts = {r.part: r.first_id for r in docs.select("doc_id", part.alias("part"))
              .groupBy("part").agg(F.max("doc_id").alias("first_id")).collect()}
    filled = sorted(firsts)
    before = {p: filled[i - 1] for i, p in enumerate(filled)}
    known = range(len(limits) + 1)
    first_ids = F.lit([firsts.get(p) for p in known]).cast("array<bigint>")
    previous = F.lit([before.get(p, 0) for p in known]).cast("array<int>")
    copies = F.when(first_ids[F.col("part")].eqNullSafe(F.col("doc_id")),
                    F.array(F.col("part"), -previous[F.col("part")] - 1)
                    ).otherwise(F.array(F.col("part")))
    return (docs.withColumn("part", part).withColumn("place", F.explode(copies))
            .select(F.when(F.col("place") < 0, -F.col("place") - 1).otherwise(F.col("place"))
                    .alias("part"), (F.col("place") >= 0).alias("own"), "doc_id", "text")
            .repartition(max(len(filled), 1), "part")
            .sortWithinPartitions("part", F.desc("own"), F.desc_nulls_last("doc_id"), "text"))


def compare_with_next(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of its text edited with the next document, by falling
    id: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hex), near_edited and
    near_next (likeness of the fingerprints).

    Ids are whole numbers. Equal ids are taken in the order of their texts, null ids last. Null
    texts are empty; texts without words all have the same fingerprint.
    """
    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # (doc_id, text, fingerprint) of the document waiting for its next one
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for some in by_bytes(batch):
                rows = []
                for own, doc_id, text in zip(*(some.column(c).to_pylist()
                                               for c in ("own", "doc_id", "text"))):
                    if last is None and not own:
                        continue  # another document with the id of the extra one
                    mark = fingerprint(text)
                    if last is not None:
                        changed = edited(last[1], text)
                        new = fingerprint(changed)
                        rows.append((last[0], len(last[1]),
                                     hashlib.sha256(changed.encode()).hexdigest(),
                                     last[2].tobytes().hex(), new.tobytes().hex(),
                                     likeness(last[2], new), likeness(last[2], mark)))
                    last = (doc_id, text, mark) if own else None
                columns = list(zip(*rows)) if rows else [()] * len(names)
                types = [id_type, pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names)

    return with_next(docs).mapInArrow(
        compare, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, near_id, similarity): documents whose signatures agree in a whole band and whose
    shingles are at least `percent` / 100 alike; near_id is the lesser id.

    These are links enough to connect all documents that a chain of such pairs connects, not every
    pair. Texts with equal shingles are compared as one. Each is first compared with the centre of
    each of its bands, then with the others there that are not in its class by then, so large
    groups of copies do not give all their pairs. Texts without words and null ids have no near
    duplicates.
    """
    docs = id_and_text(docs, id_col, text_col).where("doc_id is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def bands(batch: pa.RecordBatch) -> dict:
        sets = [shingles(t, SHINGLE_WORDS) for t in batch.column("text").to_pylist()]
        keys = [[xxhash.xxh64_intdigest(band.tobytes(), i) - 2**63 for i, band in
                 enumerate(signature(s).reshape(-1, BAND_ROWS))] if len(s) else [] for s in sets]
        return {"doc_id": batch.column("doc_id"), "bands": keys,
                "node": [xxhash.xxh64_intdigest(s.tobytes()) - 2**63 for s in sets],
                "shingles": [s.view(np.int64) for s in sets]}

    marked = stored(map_batches(docs, f"doc_id {kind}, node bigint, bands array<bigint>, "
                                      "shingles array<bigint>", bands)
                    .where("size(shingles) > 0"), "signatures")
    sets = stored(marked.drop("doc_id").dropDuplicates(["node"]), "shingle-sets")
    ids = marked.groupBy("node").agg(F.min("doc_id").alias("least"))

    def alike(pairs: DataFrame) -> DataFrame:
        left, right = (sets.select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}"))
                       for end in ("a", "b"))
        common = F.size(F.array_intersect("of_a", "of_b"))
        return (pairs.join(left, "a").join(right, "b")
                .select("a", "b", (common / (F.size("of_a") + F.size("of_b") - common)).alias("similarity"))
                .where(F.col("similarity") >= percent / 100))

    rows = sets.select("node", F.size("shingles").alias("n"), F.explode("bands").alias("band"))
    centres = rows.groupBy("band").agg(F.min("node").alias("a"))
    tried = stored(rows.join(centres, "band").where("a != node")
                   .select("a", F.col("node").alias("b")).distinct(), "centre-pairs")
    first = stored(alike(tried), "centre-links")

    placed = stored(rows.join(connected_components(first.select("a", "b")), "node", "left")
                    .withColumn("label", F.coalesce("label", "node")), "placed")
    # Bands with several classes; the members of large ones are dealt to parts.
    several = (placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                          F.ceil(F.count("*") / BAND_PART).alias("parts"))
               .where("low < high").select("band", "parts"))
    left = placed.join(several, "band")
    x = left.withColumn("part", F.pmod(F.xxhash64("node"), "parts")).alias("x")
    y = left.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("y")
    sizes = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    rest = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.part") == F.col("y.part"))
                   & (F.col("x.label") < F.col("y.label")) & sizes)
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
            .distinct().join(tried, ["a", "b"], "left_anti"))

    links = first.unionByName(alike(rest))
    for end in ("a", "b"):
        links = links.join(ids.select(F.col("node").alias(end), F.col("least").alias(f"id_{end}")), end)
    copies = marked.select("doc_id", "node").join(ids, "node").select(
        "doc_id", F.col("least").alias("near_id"), F.lit(1.0).alias("similarity"))
    return links.select(F.greatest("id_a", "id_b").alias("doc_id"), F.least("id_a", "id_b").alias("near_id"),
                        "similarity").unionByName(copies).where("doc_id != near_id").distinct()


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they change with a third of the text."""
    return compare_with_next(tables.load(spark, sf_dir, "documents"))
