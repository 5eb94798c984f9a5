"""Live fetches through an injected transport. The API answers here are made up for the test."""

import json

from reelmetrics.plans import ingest as ING
from reelmetrics.sources import api

D = "2024-03-08"


def fake_factory():
    """A transport over an in-memory catalog of 7 items, 3 per page, with one flaky page
    and one failing statistics lookup."""
    def factory():
        calls = {"page2": 0}

        def transport(resource, params):
            if resource == "medias":
                page, per = params["page"], params["per_page"]
                if page == 2 and calls["page2"] == 0:
                    calls["page2"] += 1
                    return 429, "slow down"
                items = [{"id": i, "name": f"Clip {i}"} for i in range(1, 8)]
                return 200, json.dumps(items[(page - 1) * per: page * per])
            media_id = int(resource.split("/")[2])
            if media_id == 5:
                return 500, "error"
            return 200, json.dumps({"load_count": 10, "play_count": media_id,
                                    "play_rate": 0.1, "hours_watched": 1.0,
                                    "engagement": 0.5, "visitors": 3})
        return transport
    return factory


def test_live_ingest_lands_every_page_and_item(spark, scratch):
    status = ING.ingest_live(spark, fake_factory(), D, scratch)
    row = status.first()
    assert (row.status, row.records_ingested) == ("SUCCESS", 7)
    pages = spark.read.parquet(f"{scratch}/captured/catalog_pages")
    assert pages.where("page_number = 2").count() == 2          # the 429 and its retry
    landed = {r.media_id: r.play_count for r in ING.landed_envelopes(spark, f"{scratch}/raw", D).collect()}
    assert sorted(landed) == list(range(1, 8))
    assert landed[5] is None and landed[3] == 3
    stats = spark.read.parquet(f"{scratch}/captured/stats_responses")
    assert stats.where("media_id = 5").count() == 2             # retried once, then given up
    assert stats.select("request_id").distinct().count() == stats.count()


def test_fetch_stops_after_the_short_page(spark, scratch):
    pages = api.fetch_catalog_pages(spark, fake_factory(), D, f"{scratch}/pages",
                                    pages_per_batch=2, per_page=3)
    assert sorted({r.page_number for r in pages.collect()}) == [1, 2, 3, 4]


def test_known_pages_are_requested_until_usable_or_used_up(spark, scratch):
    # Made-up answers: page 4 comes at the third request, then the API has no more to say.
    answers = {4: [(None, None), (200, '{"no": "array"}'), (200, '[{"id": 1}, {"name": "no id"}]'), (200, "[]")],
               9: [(200, '[{"id": 1, "name": "later"}, {"id": 2}]')]}
    stats = {1: [(404, ""), (200, '{"play_count": NaN}'), (200, '{"play_count": 6}')], 2: [(500, "")]}

    def factory():
        asked = {}

        def transport(resource, params):
            key = params.get("page") or int(resource.split("/")[2])
            asked[key] = asked.get(key, 0) + 1
            return dict(enumerate((answers if params else stats)[key], 1)).get(asked[key])
        return transport

    for run in (1, 2):
        row = ING.ingest_live(spark, factory, D, scratch, [4, 9], 50, 50).first()
        assert (row.status, row.records_ingested, len(row.errors)) == ("SUCCESS", 2, 1)
        got = ING.landed_envelopes(spark, f"{scratch}/raw", D).collect()
        assert sorted((r.media_id, r.name, r.play_count) for r in got) == [(1, "later", 6), (2, "unknown", None)]
        pages, lookups = (spark.read.parquet(f"{scratch}/captured/{t}") for t in ("catalog_pages", "stats_responses"))
        assert (pages.count(), lookups.count()) == (4 * run, 4 * run)
        assert pages.select("page_id").distinct().count() == 4 * run


def test_a_page_that_never_answers_lands_nothing(spark, scratch):
    transport = lambda resource, params: (503, "down") if params.get("page") == 2 else (200, '[{"id": 1}]')
    row = ING.ingest_live(spark, lambda: transport, D, scratch, [1, 2]).first()
    assert (row.status, row.records_ingested) == ("FAILED", 0)
    assert ING.landed_envelopes(spark, f"{scratch}/raw", D).isEmpty()
    assert spark.read.schema(api.STATS_SCHEMA).parquet(f"{scratch}/captured/stats_responses").isEmpty()


def test_the_catalog_is_a_data_source_with_a_partition_for_each_page(spark):
    spark.dataSource.register(api.catalog_source(fake_factory()))
    pages = (spark.read.format("media_catalog").option("runDate", D).option("pages", "1,2,3")
             .option("perPage", 3).load())
    assert pages.rdd.getNumPartitions() == 3
    got = sorted((r.page_number, r.http_status) for r in pages.collect())
    assert got == [(1, 200), (2, 200), (2, 429), (3, 200)]


def test_a_long_catalog_shares_tasks():
    def parts(last):
        reader = api._CatalogReader({"runDate": "2024-03-08", "pages": ",".join(map(str, range(1, last + 1)))}, None)
        return [p.value for p in reader.partitions()]

    assert [len(p) for p in parts(30)] == [1] * 30
    long = parts(30_001)
    assert len(long) <= api.MOST_PAGE_TASKS and sum(long, []) == list(range(1, 30_002))
