"""Hot keys: one (date, media) with very many copies, one project holding most media."""

import json

from builders import envelope, listing
from reelmetrics.operators import reports as R
from reelmetrics.operators.curate import project_dim_media, project_fact_engagement
from reelmetrics.operators.dedup import latest_raw_per_key
from reelmetrics.sources import raw_zone as RZ

D = "2024-03-08"
T = "2024-03-09 00:00:00"


def test_hot_copies_and_hot_project(spark):
    objects = []
    # 600 copies of media 1 spread over many objects; the copy at hour 23 wins.
    for i in range(600):
        h = 23 if i == 417 else i % 23
        doc = envelope(1, name=f"copy {i}", ingested=f"{D}T{h:02d}:00:00")
        objects.append((f"raw/execution_date={D}/b{i}.jsonl", None, 1, "e", json.dumps(doc)))
    # 300 media, all but 10 in project 7.
    for m in range(2, 302):
        project = (7, "Hot") if m > 11 else (m, f"P{m}")
        doc = envelope(m, name=f"m{m}", plays=m * 3 % 97, project=project)
        objects.append((f"raw/execution_date={D}/c{m}.jsonl", None, 1, "e", json.dumps(doc)))
    lst = listing(spark, objects).repartition(16)
    latest = latest_raw_per_key(RZ.envelopes(RZ.parse_documents(RZ.documents(lst))))
    rows = latest.collect()
    assert len(rows) == 301
    assert [r.name for r in rows if r.media_id == 1] == ["copy 417"]
    dim, fact = project_dim_media(latest, T), project_fact_engagement(latest, T)
    top = R.project_top_videos(dim, fact).where("project_id = 7").orderBy("rank").collect()
    hot = sorted(((r.play_count, r.media_id) for r in rows if r.project_id == 7),
                 key=lambda x: (-x[0], x[1]))[:3]
    assert [(r.plays, r.media_id) for r in top] == hot
    expected = sum(1 for r in rows if r.project_id == 7)
    assert R.project_engagement_rollup(dim, fact).where("project_id = 7").first().videos == expected
