"""Exact similarity join of documents by their word shingles, as classes of linked documents.

1. Documents with equal shingle sets are one node.
2. A node of n shingles that shares fewer than n * threshold of them with all others can have no
   link. A part of all shingles, those with the lowest hashes, shows this for most nodes.
3. The shingles of the others are put in order, rare ones first. Of two linked nodes each has a
   common shingle in its prefix, the first n - n * threshold + 1. Nodes with the same size and
   the same shared shingles in the prefix form a group.
4. Groups that share a prefix shingle and pass the filters on size and position are paired, and
   their members verified. A few central groups are paired with all others first. After that
   only members that are not yet in the same class are compared, so large groups of copies do
   not give all their pairs. As long as these would still be many, further rounds pair them with new
   centres only, which merges the classes of a large group of near copies. A bitmap of each set, in which every shingle flips one bit, bounds
   from below by how many shingles two sets differ, and leaves few pairs that fail in the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.llm.common import having_key, id_and_text, map_batches, stored
from reelmetrics.llm.components import connected_components
from reelmetrics.llm.shingles import shingles

CENTRES, MORE_CENTRES = 4, 16  # in the first round, and in each further one
OPEN_PAIRS, OPEN_LINKS = 50, 4  # for each posting and each node, what may be left for the last join
BITMAP_WORDS = 8  # of 64 bits


def _needed(n: Column, percent: int) -> Column:
    """The least whole number of shingles that is `percent` of n or more."""
    return F.ceil(n * percent / F.lit(100) - F.lit(1e-9)).cast("long")


def _bitmap(found: np.ndarray) -> np.ndarray:
    """Each shingle flips the bit that its lowest bits name."""
    bits = 64 * BITMAP_WORDS
    flips = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(flips & 1).view(np.int64)


def _shingle_table(docs: DataFrame, size: int, low_share: float, full: bool) -> DataFrame:
    """doc_id, node (hash of the shingle set), n, and the shingles: all of them, with the set's
    bitmap, or those with the lowest hashes."""
    limit = np.uint64(int(low_share * 2**64) - 1) if not full else np.uint64(2**64 - 1)

    def work(batch: pa.RecordBatch) -> dict:
        nodes, counts, values, ends, bitmaps = [], [], [], [0], []
        for text in batch.column("text").to_pylist():
            found = shingles(text, size)
            nodes.append(xxhash.xxh64_intdigest(found.tobytes()) - 2**63)
            counts.append(len(found))
            values.append(found[:np.searchsorted(found, limit, "right")])
            ends.append(ends[-1] + len(values[-1]))
            if full:
                bitmaps.append(_bitmap(found))
        flat = np.concatenate(values) if values else np.empty(0, np.uint64)
        return {"doc_id": batch.column("doc_id"), "node": nodes, "n": counts,
                "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                     pa.array(flat.view(np.int64))),
                "bitmap": bitmaps}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, f"doc_id {kind}, node bigint, n bigint, shingles array<bigint>"
                       + ", bitmap array<bigint>" * full, work)


def _possible(table: DataFrame, percent: int) -> DataFrame:
    """(node, n) of the nodes that few enough unshared shingles leave a chance of a link."""
    # A shingle is unshared if all its documents have the same set.
    alone = (table.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.min("node").alias("node"), F.max("node").alias("other"))
             .where("node = other").groupBy("node").agg(F.count("*").alias("alone")))
    nodes = table.where("n > 0").groupBy("node").agg(F.first("n").alias("n"),
                                                     F.min("doc_id").alias("doc_id"))
    return (nodes.join(alone, "node", "left")
            .where(F.coalesce("alone", F.lit(0)) <= F.col("n") - _needed(F.col("n"), percent))
            .select("node", "n", "doc_id"))


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, node, n, place): the shared shingles in the prefix of each node."""
    rows = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    counts = stored(rows.groupBy("shingle").agg(F.count("*").alias("nodes"))
                    .where("nodes > 1"), "shingle-counts")
    ordered = Window.partitionBy("node").orderBy("nodes", "shingle")
    placed = (rows.join(counts, "shingle")
              .withColumn("shared", F.count("*").over(Window.partitionBy("node")))
              .withColumn("place", F.row_number().over(ordered) + F.col("n") - F.col("shared")))
    return (placed.where(F.col("place") <= F.col("n") - _needed(F.col("n"), percent) + 1)
            .select("shingle", "node", "n", "place"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common))
            .select("a", "b"))


def _fits(percent: int) -> Column:
    """Whether two nodes x and y can reach the similarity if this is the first shingle they share
    in the common order: what follows it bounds what else they have in common."""
    n, m, i, j = (F.col(c) for c in ("x.n", "y.n", "x.place", "y.place"))
    most = 1 + F.least(n - i, m - j)
    return most * (100 + percent) >= (n + m) * percent


def _near(percent: int) -> Column:
    """Whether the bitmaps of x and y differ in no more bits than similar sets have shingles that
    only one of them holds."""
    bits = sum((F.bit_count(F.col("x.bitmap")[i].bitwiseXOR(F.col("y.bitmap")[i]))
                for i in range(BITMAP_WORDS)), F.lit(0))
    return bits * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)


def _centre_pairs(posts: DataFrame, turn: int, percent: int) -> DataFrame:
    """Candidate pairs (a, b) of each node and a few centres of its shingles. Every turn has other
    centres, and the same ones everywhere, so that a node meets those that most others meet. With
    labels, only nodes of different classes are paired."""
    first = Window.partitionBy("shingle").orderBy(F.xxhash64("node", F.lit(turn)), "node")
    centres = (posts.drop("prefix").withColumn("rank", F.row_number().over(first))
               .where(F.col("rank") <= (MORE_CENTRES if turn else CENTRES)))
    apart = F.col("x.label") != F.col("y.label") if "label" in posts.columns else F.lit(True)
    return (posts.alias("x").join(centres.alias("y"), "shingle").where(apart & _fits(percent) & _near(percent))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")))


def _open_pairs(spread: DataFrame) -> tuple[int, int]:
    """How many pairs of nodes share a shingle but no class, and the most nodes of any shingle."""
    total = F.sum("n")
    pairs = (total * total - F.sum(F.col("n") * F.col("n"))) / 2
    return tuple(spread.groupBy("shingle", "label").agg(F.count("*").alias("n")).groupBy("shingle")
                 .agg(pairs.alias("pairs"), total.alias("nodes"))
                 .agg(F.coalesce(F.sum("pairs"), F.lit(0)), F.coalesce(F.max("nodes"), F.lit(0))).first())


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) enough to connect every two nodes that a chain of similar nodes connects."""
    prefixes = stored(_prefixes(sets, percent), "prefixes")
    alike = Window.partitionBy("n", "prefix")
    in_order = F.sort_array(F.collect_list(F.struct("place", "shingle")))["shingle"]
    groups = stored(prefixes.groupBy("node").agg(F.first("n").alias("n"), in_order.alias("prefix"))
                    .join(sets.select("node", "bitmap"), "node")
                    .select("node", "prefix", "bitmap", F.min("node").over(alike).alias("group")),
                    "prefix-groups")
    posts = stored(prefixes.join(groups.where("node = group").select("node", "bitmap"), "node"),
                   "postings")
    members = groups.select(F.least("node", "group").alias("a"), F.greatest("node", "group").alias("b"))
    tried = _centre_pairs(posts, 0, percent).unionByName(members).where("a != b").distinct()
    labels = connected_components(stored(_verified(tried, sets, percent), "first-links"))

    # What is left: members of the same group or of paired groups, in different classes so far.
    turn, linked, nodes = 0, None, groups.count()
    while True:
        placed = groups.join(labels, "node", "left").select(
            "node", "prefix", "bitmap", F.coalesce("label", "node").alias("label"))
        spread = stored(prefixes.join(placed, "node"), "postings")
        pairs, longest = _open_pairs(spread)
        # The centres are a sample of each list, so they tell how many links the rest may hold.
        few = linked is not None and linked * longest <= OPEN_LINKS * MORE_CENTRES * nodes
        if few or pairs <= OPEN_PAIRS * spread.count():
            break
        turn += 1
        more = stored(_verified(_centre_pairs(spread, turn, percent).distinct(), sets, percent), "more-links")
        linked = more.count()
        labels = connected_components(more.unionByName(
            labels.select(F.col("node").alias("a"), F.col("label").alias("b"))))
    # Each pair comes up once, at the first shingle of both prefixes.
    met = F.array_intersect("x.prefix", "y.prefix")[0] == F.col("x.shingle")
    rest = (spread.alias("x").join(spread.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                                   & (F.col("x.label") < F.col("y.label")) & _fits(percent)
                                   & _near(percent) & met)
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")))
    # The classes found so far stand in for the many links within them.
    return (labels.select(F.col("node").alias("a"), F.col("label").alias("b"))
            .unionByName(_verified(rest, sets, percent)))


def linked_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row. Two documents are linked when the Jaccard
    similarity of their shingle sets is `percent` / 100 or more; component_id is the least doc_id
    that links reach.

    Null and empty texts, and texts of white space, have no shingles and are their own component.
    So are rows with a null id unless links reach another id. Repeated rows are returned each.
    """
    docs = id_and_text(docs, id_col, text_col)
    # Twice the share of unshared shingles that a linked node may have.
    low = min(1.0, 2.2 * (100 - percent) / 100)
    table = stored(_shingle_table(docs, shingle_words, low, full=False), "shingles")
    possible = stored(_possible(table, percent), "possible-nodes")
    texts = having_key(docs, possible.select("doc_id"), "doc_id")
    sets = stored(_shingle_table(texts, shingle_words, 1, full=True)
                  .join(possible.select("node"), "node", "left_semi")
                  .dropDuplicates(["node"]).drop("doc_id"), "shingle-sets")
    labels = connected_components(_links(sets, percent))
    rows = table.select("doc_id", "node", "n")
    least = (rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
             .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    classes = least.groupBy("label").agg(F.min("least").alias("component"))
    named = stored(least.select("node", "label").join(classes, "label")
                   .select("node", "component"), "classes")
    return (rows.join(named, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("doc_id"))
                    .otherwise(F.col("component")).alias("component_id")))


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the class of those that share nine tenths of their three-word runs."""
    return linked_documents(tables.load(spark, sf_dir, "documents"), 3, 90)
