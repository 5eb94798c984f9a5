"""Properties over generated raw zones (made-up envelopes, some corrupt)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import envelope, listing
from reelmetrics.operators.dedup import latest_raw_per_key
from reelmetrics.sources import raw_zone as RZ

DATES = ["2024-03-07", "2024-03-08"]

doc = st.one_of(
    st.builds(lambda i, h, p: json.dumps(envelope(i, ingested=f"2024-03-08T0{h}:00:00", plays=p)),
              st.integers(1, 6), st.integers(0, 9), st.one_of(st.none(), st.integers(0, 50))),
    st.sampled_from(['{"media_id": "unknown"}', "{ truncated", "", "[]", '{"media_id": 2.5}']),
)
obj = st.tuples(st.sampled_from(DATES), st.booleans(), st.lists(doc, min_size=1, max_size=4))


def to_objects(objs):
    out = []
    for n, (date, whole, docs) in enumerate(objs):
        if whole:
            out.append((f"raw/execution_date={date}/media_id={n}/data.json", None, 1, "e", docs[0]))
        else:
            out.append((f"raw/execution_date={date}/b{n}.jsonl", None, 1, "e", "\n".join(docs)))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(obj, min_size=1, max_size=8))
def test_valid_plus_rejected_equals_documents_and_keys_are_unique(spark, objs):
    lst = listing(spark, to_objects(objs))
    docs = RZ.each_document_once(RZ.documents(lst)).count()
    valid, rejected = RZ.read_raw_zone(lst).count(), RZ.quarantine(lst).count()
    assert valid + rejected == docs
    env = RZ.envelopes(RZ.parse_documents(RZ.documents(lst)))
    latest = latest_raw_per_key(env)
    keys = [(r.execution_date, r.media_id) for r in latest.collect()]
    assert len(keys) == len(set(keys)) == env.select("execution_date", "media_id").distinct().count()
    shuffled = RZ.envelopes(RZ.parse_documents(RZ.documents(lst.union(lst).repartition(3))))
    assert sorted(latest.collect()) == sorted(latest_raw_per_key(shuffled).collect())
