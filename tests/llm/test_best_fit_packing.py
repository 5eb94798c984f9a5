"""Best-fit packing on small made-up documents."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelmetrics.llm.best_fit_packing import pack_whole_documents, packing_plan

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bins(counts, capacity):
    plan = packing_plan(np.array(counts), capacity)
    used = np.zeros(capacity + 1, np.int64)
    for times, recipe in plan:
        assert times > 0 and sum(recipe) <= capacity
        np.add.at(used, recipe, times)
    assert (used == counts).all()
    return sum(times for times, _ in plan)


def test_plans_use_every_piece_once_and_fill_gaps_exactly():
    assert bins([0] * 11, 10) == 0
    counts = np.zeros(11, int)
    counts[[10, 7, 3, 6, 4, 5]] = 3, 2, 2, 1, 1, 4  # single complements only
    assert bins(counts, 10) == 3 + 2 + 1 + 2
    counts = np.zeros(101, int)
    counts[[60, 11, 12, 17]] = 1000, 1000, 1000, 1000  # three lengths fill the gap of each 60
    assert bins(counts, 100) == 1000
    counts = np.zeros(8, int)
    counts[1] = 15
    assert bins(counts, 7) == 3


def test_plans_come_close_to_the_lower_bound():
    r = np.random.default_rng(3)
    for high in (60, 200, 256):
        counts = np.bincount(r.integers(1, high + 1, 5000), minlength=257)
        counts[0] = 0
        least = -(-int((counts * np.arange(257)).sum()) // 256)
        large = int(counts[129:].sum())
        assert bins(counts, 256) <= max(least, large) + max(2, least // 100)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdeilmnorst") for _ in range(r.randint(2, 8)))
    some = [" ".join(word() for _ in range(r.randint(1, 90))) for _ in range(60)]
    return some + ["", None, "  ", some[0], some[0], "a" * 4000, " ".join(word() for _ in range(3000))]


def test_pieces_hold_whole_documents(spark, texts):
    rows = [(i if i % 9 else None, t, 1, 2, "x") for i, t in enumerate(texts)]
    rows.append(rows[3])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int, task int, number string").repartition(3)
    got = pack_whole_documents(docs, BYTES, capacity=128, end_id=2).collect()
    tokenizer = Tokenizer.from_file(BYTES)
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        first = (len(ids) - 1) % 128 + 1
        edges = [0, *range(first, len(ids) + 1, 128)]
        want += [(str(doc_id), k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(sequences) == -(-sum(r.length for r in got) // 128)


def test_an_empty_table_has_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_whole_documents(docs, BYTES).collect() == []
