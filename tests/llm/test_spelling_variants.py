"""Spelling variants against plain comparisons of all pairs of made-up words."""

import random
from collections import Counter

import pytest

from reelmetrics.llm import spelling_variants as S


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1:] or (len(a) == len(b) and a[i + 1:] == b[i + 1:]))


def changed(r, word):
    at, kind = r.randrange(len(word)), r.randrange(3)
    return word[:at] + ("" if kind == 0 else r.choice("abcdeÀéß")) + word[at + (kind < 2):]


def plain_variants(counts):
    rows = {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= 5 * n else None
        rows[w] = [w, form, None, n, len(others), counts[form] if form else None]
    for w, row in rows.items():
        root = w
        while rows[root][1]:
            root = rows[root][1]
        row[2] = root
    return sorted(map(tuple, rows.values()))


@pytest.fixture(scope="module")
def words():
    r = random.Random(12)
    some = ["".join(r.choice("abcde") for _ in range(r.randint(5, 9))) for _ in range(150)]
    some += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "abababab", "babababa", "ananananana"]
    for _ in range(3):
        some += [changed(r, r.choice(some)) for _ in range(200)]
    return {w: r.choice([1, 4, 5, 6, 30, 160]) for w in some}


@pytest.mark.parametrize("frequent", [3, 100])
def test_variants_equal_all_pairs(spark, words, frequent):
    r = random.Random(2)
    stream = [w for w, n in words.items() for _ in range(n)]
    r.shuffle(stream)
    texts = [" ".join(stream[i:i + 500]) for i in range(0, len(stream), 500)]
    texts = [t.replace("a", "A") if i % 3 == 0 else t.replace(" ", "\n1_", 4) for i, t in enumerate(texts)] + [None, ""]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(4)
    counts = Counter()
    for t in texts:
        counts.update(S.letter_runs(S.lowered(t or "")))
    want = plain_variants({w: n for w, n in counts.items() if n >= 5 and len(w) >= 6})
    assert sorted(tuple(x) for x in S.spelling_variants(docs, frequent=frequent).collect()) == want
    assert sum(row[1] is not None for row in want) > 50 and any(row[1] != row[2] for row in want if row[1])


def test_only_ascii_letters_are_lowered():
    assert S.letter_runs(S.lowered("ÀB×c d1E ß_ñÑ Ωx")) == ["Àb×c", "d", "e", "ß", "ñÑ", "x"]


def test_no_table_of_words_is_broadcast(spark, monkeypatch):
    # Small tables, which Spark would broadcast if it could choose.
    plans, stored = [], S.stored

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(S, "stored", noted)
    docs = spark.createDataFrame([("editing " * 30 + "editng " * 5,)], "text string")
    found = S.spelling_variants(docs)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert {r.word: r.root for r in found.collect()} == {"editing": "editing", "editng": "editing"}
    assert sum("SortMergeJoin" in p for p in plans) >= 5
    assert not any("Broadcast" in p for p in plans)


def test_no_words(spark):
    assert S.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    with pytest.raises(ValueError):
        S.spelling_variants(spark.createDataFrame([], "text string"), min_letters=4)
