"""Prepare a document corpus for training: filter, deduplicate, decontaminate and pack it.

Each stage works on what the one before it kept. All stages but the last return rows with the
columns of the documents table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.llm.common import having_key, keep_rows, stored, stored_alone
from reelmetrics.llm.decontamination import without_items
from reelmetrics.llm.jaccard_join import linked_documents
from reelmetrics.llm.packing import pack_documents
from reelmetrics.llm.repeated_passages import remove_passages
from reelmetrics.llm.repeated_strings import remove_repeated
from reelmetrics.llm.toxicity import fit_on_labels, scorer

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under TOXIC_FROM, learned from the labels table. Null and
    empty texts stay."""
    score = scorer(fit_on_labels(docs, tables.load(spark, sf_dir, "labels")))
    return keep_rows(docs, lambda batch: (score(
        batch.column(batch.schema.get_field_index("text")).to_pylist()) < TOXIC_FROM).tolist())


def free_name(docs: DataFrame, name: str) -> str:
    """`name`, with underscores behind it while `docs` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the least id, of each class of near copies (five-word shingles,
    similarity 0.8). Rows may repeat or share an id; a null id comes after all others. Texts
    without words stay."""
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))

    def members() -> DataFrame:
        classes = (linked_documents(keyed, 5, 80, key).where("n_shingles > 0")
                   .groupBy(F.col("doc_id").alias(key))
                   .agg(F.min("component_id").alias("class"), F.count("*").alias("rows")))
        return classes.join(keyed.select(key, "doc_id").distinct(), key)

    rows = stored_alone(members, "near-copies")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key, "rows")
    first = stored(rows.groupBy("class").agg(F.min(order).alias("first"))
                   .select(f"first.{key}", "first.rows"), "first-copies")
    repeated = first.where("rows > 1").select(key)
    others = rows.join(first.where("rows = 1"), key, "left_anti").select(key)
    single = keyed.join(others, key, "left_anti")
    return single.unionByName(having_key(keyed, repeated, key).dropDuplicates([key])
                              ).select(docs.columns)


def with_cut_texts(docs: DataFrame, key: str, change: Callable[[], DataFrame]) -> DataFrame:
    """`docs` with the texts that `change` returns (doc_id, which is the column `key` of `docs`, and
    kept_text) in place of their own, and without `key`. Rows of which only white space remains go."""
    kept = free_name(docs, "kept_text")
    changed = stored_alone(lambda: change().select(F.col("doc_id").alias(key), F.col("kept_text").alias(kept)),
                           "cut-texts")
    same = docs.join(changed.select(key), key, "left_anti")
    # Nothing remains of repeated texts, so the others have one row each.
    left = changed.where(F.trim(F.translate(kept, "\t\r\n", "   ")) != "")
    cut = (docs.drop("text", "n_chars").join(left, key).withColumnRenamed(kept, "text")
           .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))
    return same.drop(key).unionByName(cut.drop(key))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur more than once, and then without
    the 400-byte strings that do, as texts with long words or none have; n_chars follows the text.
    A document of which only white space remains goes, and so do all copies of a repeated text."""
    columns, key = docs.columns, free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    docs = stored_alone(lambda: with_cut_texts(keyed, key, lambda: remove_passages(keyed, 51, key)), "cut-passages")
    left = docs.withColumn(key, F.xxhash64("text"))
    return with_cut_texts(left, key, lambda: remove_repeated(left, id_col=key).where(
        "kept_text is not null")).select(columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table, not even with a few edits."""
    return without_items(docs, tables.load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, one row for each piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_strings", cut_repeated_strings),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is written before the next stage, so
    that a lost executor costs no finished stage."""
    docs = tables.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
