"""Connected components against a plain union-find, on made-up graphs."""

import random

from reelmetrics.llm.components import connected_components


def plain_components(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    return {x: root(x) for a, b in links if a != b for x in (a, b)}


def test_chain_star_and_random_links_match_union_find(spark):
    r = random.Random(3)
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(80)]  # begins with a link to itself
    loose = [(5000 + r.randrange(400), 5000 + r.randrange(400)) for _ in range(260)]
    links = chain + star + loose + [(900_000, 2), (900_000, 1050), (1050, 1000)]
    want = plain_components(links)
    got = {row.node: row.label
           for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert set(got) == set(want)
    pairs = {(got[x], want[x]) for x in got}
    assert len(pairs) == len(set(got.values())) == len(set(want.values()))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
