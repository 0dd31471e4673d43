"""Ingest filters, crawl-list reading and sampling."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fedtox.functions.hashing import unit_hash
from fedtox.operators.filters import subsample
from fedtox.plans.jobs import ingest_posts
from fedtox.schemas import CRAWL_LIST, STATUSES
from fedtox.sources.tables import crawl_hosts

BASE = dict(
    content="<p>x</p>", crawled_from_instance="a.example", instance="z.example", is_local=False,
    created_at="2024-06-01T00:00:00Z", sensitive=False, spoiler_text="", language="en", reblog=None, media_attachments=None,
)

# (change to a passing row, kept?)
CASES = [
    ({}, True),
    ({"created_at": "2024-01-01T00:00:00Z"}, True),
    ({"created_at": "2024-12-31T23:59:59.500Z"}, True),
    ({"created_at": "2025-01-01T00:00:00Z"}, False),
    ({"created_at": "2024-01-01T00:30:00+01:00"}, False),
    ({"created_at": "junk"}, False),
    ({"created_at": None}, False),
    ({"instance": "other.example"}, True),
    ({"crawled_from_instance": "c.example"}, False),
    ({"crawled_from_instance": "A.example"}, False),
    ({"language": "de"}, False),
    ({"language": None}, False),
    ({"language": "en-US"}, False),
    ({"reblog": Row(id="7")}, False),
    ({"reblog": Row(id=None)}, True),
    ({"media_attachments": [Row(id="1")]}, False),
    ({"media_attachments": []}, True),
    ({"media_attachments": [Row(id=None)]}, True),
]


def _statuses(spark, changes):
    rows = []
    for i, (change, _) in enumerate(changes):
        r = dict(BASE, **change)
        rows.append(Row(_id=str(i), **r))
    return spark.createDataFrame(rows, STATUSES)


def test_crawl_list_lines(spark):
    lines = spark.createDataFrame([(1, "a.example"), (2, ""), (3, "  b.example \t"), (4, "A.example"), (5, "a.example"), (6, "  ")], CRAWL_LIST)
    got = [(r.line_no, r.host) for r in crawl_hosts(lines).orderBy("line_no").collect()]
    assert got == [(1, "a.example"), (3, "b.example"), (4, "A.example"), (5, "a.example")]


def test_ingest_rules(spark):
    hosts = crawl_hosts(spark.createDataFrame([(1, "a.example"), (2, ""), (3, "  b.example ")], CRAWL_LIST))
    out = {r._id: r for r in ingest_posts(_statuses(spark, CASES), hosts).collect()}
    for i, (change, kept) in enumerate(CASES):
        assert (str(i) in out) == kept, change
    assert out["0"].created_at == dt.datetime(2024, 6, 1)


def test_ingest_drops_redelivered_ids(spark):
    hosts = crawl_hosts(spark.createDataFrame([(1, "a.example")], CRAWL_LIST))
    df = _statuses(spark, [({}, True)] * 3).withColumn("_id", F.lit("same"))
    assert ingest_posts(df.repartition(3), hosts).count() == 1


def test_subsample_is_independent_of_partitioning(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("_id"))
    a = {r._id for r in subsample(df.repartition(7), 0.1, 42).collect()}
    b = {r._id for r in subsample(df.repartition(2), 0.1, 42).collect()}
    c = {r._id for r in subsample(df, 0.1, 43).collect()}
    assert a == b
    assert abs(len(a) / 20000 - 0.1) < 0.01
    assert len(a & c) < 0.2 * len(a)


def test_subsample_exact_quota_per_day(spark):
    # Days of very different sizes, one of them holding most rows.
    rows = [(f"{d}-{i}", dt.datetime(2024, 1, d, 12)) for d, n in ((1, 3), (2, 15), (3, 4000), (4, 1), (5, 25)) for i in range(n)]
    df = spark.createDataFrame(rows, "_id string, created_at timestamp")
    got = subsample(df, 0.1, 42, per="day").collect()
    per_day = Counter(r.created_at.day for r in got)
    want = {1: round(0.3), 2: round(1.5), 3: 400, 4: round(0.1), 5: round(2.5)}
    assert {d: per_day.get(d, 0) for d in want} == want
    # The chosen rows are each day's smallest hashes.
    h = {r._id: r.u for r in df.select("_id", unit_hash(42, F.col("_id")).alias("u")).collect()}
    for d in want:
        ids = sorted((h[i], i) for i, ts in rows if ts.day == d)
        assert {i for _, i in ids[: want[d]]} == {r._id for r in got if r.created_at.day == d}


class _FakeIndex:
    """An in-process stand-in for a search server with two slices of made-up hits. The first answer to each kind of
    request of a slice is lost on its way, after the server has worked on it."""

    def __init__(self):
        self.calls, self.lost = [], set()
        hit = {"content": "<p>hi</p>", "crawled_from_instance": "h.example", "created_at": "2024-05-01T00:00:00Z"}
        self.docs = {0: [{"_id": f"a{i}", "_source": hit, "sort": [10 * i]} for i in range(5)], 1: [{"_id": "b0", "_source": {"content": "x"}, "sort": [3]}]}

    def __call__(self, url, body, headers):
        self.calls.append((url, body, headers))
        if "_pit" in url:
            return 200, {"id": "pit-0"}
        own, after = body["slice"]["id"], body.get("search_after", [-1])[0]
        if (own, after) not in self.lost:
            self.lost.add((own, after))
            if own:
                return 200, {"timed_out": True, "hits": {"hits": []}}
            raise OSError("connection reset")
        hits = [h for h in self.docs[own] if h["sort"][0] > after]
        return 200, {"pit_id": f"pit-{len(self.calls)}", "hits": {"hits": hits[: body["size"]]}}


def test_search_index_finds_every_hit_once_though_answers_are_lost():
    import json

    from fedtox.sources import search_index as si

    fake = _FakeIndex()
    q = si.study_query(["h.example"])
    opts = {"hosts": "http://es.invalid:9200", "index": "posts-*", "query": json.dumps(q), "user": "u", "password": "p", "slices": "2", "page_size": "2"}
    reader = si._SliceReader(opts, transport=fake, sleep=lambda s: None)
    slices = reader.partitions()
    rows = [r for p in slices for r in reader.read(p)]
    assert sorted(r[0] for r in rows) == ["a0", "a1", "a2", "a3", "a4", "b0"]
    assert [r[0] for r in reader.read(slices[0])] == ["a0", "a1", "a2", "a3", "a4"]  # a repeated task
    assert all(len(r) == len(si.RAW_COLUMNS) for r in rows)
    assert all(c[2]["Authorization"].startswith("Basic ") for c in fake.calls)
    assert sum("_pit" in c[0] for c in fake.calls) == 1 and all("pit" in c[1] for c in fake.calls[1:])
    sent = fake.calls[-1][1]["query"]["bool"]
    assert {"exists": {"field": "reblog.id"}} in sent["must_not"]
    assert sent["filter"][0]["range"]["created_at"] == {"gte": "2024-01-01T00:00:00", "lte": "2024-12-31T23:59:59"}


def test_a_rerun_replaces_a_stage(spark, tmp_path):
    from fedtox.sources import tables

    path = f"{tmp_path}/posts"
    tables.write_stage(spark.range(5), path)
    tables.write_stage(spark.range(3), path)
    assert spark.read.parquet(path).columns == ["id"] and spark.read.parquet(path).count() == 3
    tables.write_stage(tables.read_stage(spark, path).where("id > 0"), path)  # a stage may read itself
    failing = spark.range(9).select(F.raise_error(F.lit("stop")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        tables.write_stage(failing, path)
    assert sorted(r.id for r in tables.read_stage(spark, path).collect()) == [1, 2]
    (tmp_path / "begun" / "_temporary").mkdir(parents=True)
    with pytest.raises(OSError, match="not finished"):
        tables.read_stage(spark, f"{tmp_path}/begun")
    (tmp_path / "other").mkdir()
    with pytest.raises(FileExistsError):
        tables.write_stage(spark.range(1), f"{tmp_path}/other")


def test_search_request_gives_up_and_fails_fast():
    from fedtox.sources import search_index as si

    waits = []
    with pytest.raises(si.SearchRequestError):
        si.call_with_retries(lambda u, b, h: (503, {}), "u", {}, {}, retries=10, sleep=waits.append, rand=lambda: 0.5)
    assert waits == [2**i + 0.5 for i in range(9)]
    with pytest.raises(si.SearchRequestError):
        si.call_with_retries(lambda u, b, h: (401, {}), "u", {}, {}, sleep=waits.append)
    assert len(waits) == 9


def test_exported_hits_apply_the_study_query(spark, tmp_path):
    import json

    from fedtox.sources import search_index as si

    # Made-up hits: one kept, and one failing each of the query's conditions.
    base = {"content": "hi", "crawled_from_instance": "h.example", "created_at": "2024-12-31T23:59:59.500Z", "language": "en"}
    hits = [
        {"_id": "keep", "_source": base},
        {"_id": "late", "_source": {**base, "created_at": "2025-01-01T00:00:00Z"}},
        {"_id": "host", "_source": {**base, "crawled_from_instance": "other.example"}},
        {"_id": "lang", "_source": {**base, "language": "de"}},
        {"_id": "boost", "_source": {**base, "reblog": {"id": "9"}}},
        {"_id": "media", "_source": {**base, "media_attachments": [{"id": None}, {"id": "m"}]}},
        {"_id": "nullmedia", "_source": {**base, "media_attachments": [{"id": None}], "reblog": {"id": None}}},
    ]
    p = tmp_path / "hits.json"
    p.write_text("\n".join(json.dumps(h) for h in hits))
    hosts = spark.createDataFrame([("h.example",)], "host string")
    got = si.read_exported_hits(spark, str(p), hosts)
    assert sorted(r._id for r in got.collect()) == ["keep", "nullmedia"]
    assert tuple(got.columns) == si.RAW_COLUMNS
