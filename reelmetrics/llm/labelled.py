"""Bounded training samples for the text classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, parts: int) -> Column:
    """A row's part by its id alone: crc32 of the id as text, modulo `parts`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def training_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column,
                    per_class: int) -> tuple[pd.DataFrame, float]:
    """At most `per_class` labelled texts of each class, as (doc_id, text, label), and what to add
    to the log odds of label 1 in this sample to get those among all allowed labels.

    `docs` has doc_id and text, `labels` has doc_id and the 0/1 column `label`; only rows for
    which `allowed` holds are used. Rows are taken in the order of a hash of their id. The chosen
    ids are few, so they are sent to the documents and no text is shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(allowed)
    some = [known.where(F.col("label") == k).dropDuplicates(["doc_id"])
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    counts = {r.label: r.n for r in known.where(F.col("label").isin(0, 1)).groupBy("label")
              .agg(F.count_distinct("doc_id").alias("n")).collect()}
    # A larger class is sampled at a lower rate, which makes it look too rare.
    zero, one = (max(counts.get(k, 0) / per_class, 1.0) for k in (0, 1))
    chosen = F.broadcast(some[0].unionByName(some[1]))
    found = docs.join(chosen, "doc_id").select("doc_id", "text", "label").toPandas()
    return found.sort_values(["doc_id", "text"], ignore_index=True), float(np.log(one / zero))
