"""Deal rows to shards by a keyed permutation of their global row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.llm.common import stored

ROUNDS = 6
# A walk leaves the spare places of the domain after a few steps; with under 2 * sqrt(n) spare
# places this many steps are enough for every n up to 1000 and, beyond, for any practical key.
WALK_STEPS = 64


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of row `number` in a keyed shuffle of 0..n-1: a Feistel network over a
    rows-by-columns grid just larger than n, walked again while it ends on a spare place."""
    rows = max(1, math.isqrt(n - 1) + 1 if n > 1 else 1)
    cols = max(1, -(-n // rows))

    def once(x: Column) -> Column:
        high, low = F.floor(x / cols).cast("long"), F.pmod(x, F.lit(cols))
        for i in range(ROUNDS):
            if i % 2:
                low = F.pmod(low + F.pmod(F.xxhash64(high, F.lit(seed + i)), F.lit(cols)), F.lit(cols))
            else:
                high = F.pmod(high + F.pmod(F.xxhash64(low, F.lit(seed + i)), F.lit(rows)), F.lit(rows))
        return (high * cols + low).cast("long")

    first = once(number)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK_STEPS)), first,
                         lambda x, _: F.when(x < n, x).otherwise(once(x)))
    return F.when(first < n, first).otherwise(walked)


def shard_rows(docs: DataFrame, shards: int, seed: int = 17, id_col: str = "doc_id",
               text_col: str = "text", buckets: int = 4096) -> DataFrame:
    """Shuffle all rows reproducibly and deal them to `shards` shards whose row counts differ
    by at most one.

    Returns doc_id, size (UTF-8 bytes of the text and 8 more), text_crc32, row (global row
    number), shard and slot (gapless place in the shard). Row numbers follow the rows' own
    values, not the layout of the input: rows fall into hash `buckets`, are numbered there, and
    the buckets' counts give the numbers before. Equal rows are counted first and numbered
    together, so no copy count is too large for a task. A null text has size 8 and checksum 0;
    an empty table gives no rows.
    """
    text = docs[text_col]
    rows = docs.select(docs[id_col].alias("doc_id"),
                       (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
                       F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    key = F.xxhash64("doc_id", "size", "text_crc32", F.lit(seed))
    groups = stored(rows.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies"))
                    .withColumn("order", key)
                    .withColumn("bucket", F.pmod("order", F.lit(buckets)).cast("int")), "row-groups")
    # At most `buckets` rows.
    counts = groups.groupBy("bucket").agg(F.sum("copies").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    n = groups.agg(F.sum("copies")).first()[0] or 0
    inside = (Window.partitionBy("bucket").orderBy("order", "doc_id", "size", "text_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    numbered = (groups.withColumn("earlier", F.coalesce(F.sum("copies").over(inside), F.lit(0)))
                .join(F.broadcast(offsets), "bucket")
                .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
                .withColumn("row", F.col("base") + F.col("earlier") + F.col("copy") - 1))
    place = numbered.withColumn("place", permuted(F.col("row"), max(n, 1), seed))
    return place.select("doc_id", "size", "text_crc32", "row",
                        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                        F.floor(F.col("place") / shards).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """All documents dealt to 24 shards of equal row counts."""
    dealt = shard_rows(tables.load(spark, sf_dir, "documents"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
