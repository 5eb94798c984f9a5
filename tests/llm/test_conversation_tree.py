"""The tree of conversations against a plain dictionary of first turns. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from reelmetrics.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id bigint, turn int, role string, text string, path string, depth int, n_convs int"


def plain_tree(conversations):
    """Expected rows of conversation_tree for {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for i in sorted(conversations):
        turns = tuple(conversations[i])
        ends[turns].append(i)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    parents = {p[:-1] for p in members if p}
    rows = []
    for p, own in members.items():
        under = [q for q in members if q[:len(p)] == p]
        rows.append((own[0], len(p), members[p[:-1]][0] if p else None, len(own),
                     sum(len(q) == len(p) + 1 for q in under), sum(q not in parents for q in under),
                     sum((len(members[q]) - 1) * len(q[-1][1]) for q in under if q),
                     hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(6)
    says = lambda: ("user", "") if r.random() < .1 else (r.choice(["user", "bot"]), r.choice(["hi", "größe", "ok then", "no"]))
    some = {i * 3 - 20: [says() for _ in range(r.randint(0, 5))] for i in range(150)}
    some |= {1000 + i: [("user", "start")] * (i % 4) for i in range(60)}  # many that are equal
    return some | {5000: [("user", "on and on")] * 40}


@pytest.mark.parametrize("size", [7, 2048])
def test_tree_equals_plain_search(spark, conversations, size):
    rows = [(i, d if d else None, role, text or None, "p", 1, 2)
            for i, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "lost", "p", 1, 2)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    got = [tuple(r) for r in conversation_tree(turns, ids, shard_size=size).collect()]
    assert sorted(got, key=str) == plain_tree(conversations)


def test_no_conversations_have_no_tree(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_rows_are_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi", "p", 1, 2)] * 2, SCHEMA)
    assert sorted(r.depth for r in conversation_tree(turns).collect()) == [0, 1, 2]
