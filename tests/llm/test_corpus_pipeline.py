"""Stages of the corpus pipeline on small made-up documents."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_strings, drop_near_copies
from reelmetrics.llm.repeated_passages import remove_passages
from reelmetrics.session import checkpoint_root

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeilmnorst") for _ in range(r.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def table(spark):
    return lambda rows: spark.createDataFrame(
        [(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def rows_of(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_each_class_of_copies_is_left(spark, table):
    a, b, c, d, e = (prose(i, 120) for i in range(5))
    docs = table([(1, a), (1, a), (1, a), (2, b), (2, c), (3, a + " end"), (None, d), (None, d),
                  (None, b + " end"), (4, e), (5, e), (5, ""), (6, None)])
    kept = drop_near_copies(spark, docs, "")
    want = [(1, a), (2, b), (2, c), (None, d), (4, e), (5, ""), (6, None)]
    assert rows_of(kept) == sorted(want, key=str)
    assert rows_of(cut_repeated_strings(spark, kept, "")) == sorted(want, key=str)


def test_cut_texts_find_their_rows_without_unique_ids(spark, table):
    shared = prose(9, 90)
    own = [prose(i, 60) for i in range(10, 14)]
    docs = table([(i, f"{t}\n{shared}") for i, t in zip((7, 7, None, None), own)])
    kept = cut_repeated_strings(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.text.strip()) for r in kept) == sorted(
        zip(("7", "7", "None", "None"), own))
    assert all(r.n_chars == len(r.text) for r in kept)


def test_further_columns_keep_their_values_whatever_their_names(spark, table):
    shared = prose(9, 90)
    docs = table([(i, f"{prose(30 + i, 60)}\n{shared}") for i in range(3)] + [(3, prose(40, 60))])
    for name in ("row_key", "text_key", "kept_text", "class", "rows"):
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    for stage in (drop_near_copies, cut_repeated_strings):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted((r.doc_id, r.row_key, r.text_key, r.kept_text, r["class"], r.rows) for r in kept.collect()) == [
            (i, f"row_key{i}", f"text_key{i}", f"kept_text{i}", f"class{i}", f"rows{i}") for i in range(4)]


def test_stages_leave_only_the_tables_that_their_result_reads(spark, table):
    work = f"{checkpoint_root(spark).removeprefix('file:')}/reelmetrics"
    shared = prose(9, 90)
    docs = table([(i, f"{prose(50 + i, 60)}\n{shared}") for i in range(4)])
    os.makedirs(work, exist_ok=True)
    for stage in (drop_near_copies, cut_repeated_strings):
        before = set(os.listdir(work))
        kept = stage(spark, docs, "")
        assert len(set(os.listdir(work)) - before) == 2
        assert kept.count() == 4


def test_passages_of_over_fifty_words_are_cut(spark, table):
    own = [prose(i, 60) for i in range(20, 26)]
    long, short = prose(77, 51), prose(78, 50)
    tiny = " ".join("abcdefghijklmnopqrstuvwxyz" * 2)
    parts = [long, long.upper(), short, short, tiny, tiny]
    kept = cut_repeated_strings(spark, table([(i, f"{t} {p}") for i, (t, p) in
                                              enumerate(zip(own, parts))]), "")
    want = [own[0], own[1], f"{own[2]} {short}", f"{own[3]} {short}", own[4], own[5]]
    assert [(i, t.strip()) for i, t in rows_of(kept)] == list(enumerate(want))


def test_repeated_passages_equal_a_plain_search(spark):
    r = random.Random(8)
    pool = [prose(i, 25).split() for i in range(40)]
    texts = [" \n".join(w for _ in range(r.randint(0, 9)) for w in r.choice(pool)[r.randint(0, 9):])
             for _ in range(60)] + ["again " * 70, "once " * 12]
    seen = Counter(tuple(w[k:k + 12]) for w in map(str.split, texts) for k in range(len(w) - 11))
    want = {}
    for i, w in enumerate(map(str.split, texts)):
        gone = {p for k in range(len(w) - 11) if seen[tuple(w[k:k + 12])] > 1 for p in range(k, k + 12)}
        if gone:
            want[i] = [v for p, v in enumerate(w) if p not in gone]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.kept_text.split() for r in remove_passages(docs, 12).collect()}
    assert got == want and any(want.values())
