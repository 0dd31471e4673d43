"""Scanning crawled posts out of an Elasticsearch-compatible search index.

Two ways in, with the same result:

* ``read_search_index`` scans a live index in parallel. It is a Python data source with one
  input partition per *slice* of one point in time of the index, so every Spark task pages through
  its own share of the same hits. A page is asked for by the sort values of the last hit before it,
  so a repeated request gets the same page and a repeated task the same hits. The study's filters
  (``study_query``) go to the server as the query, basic auth is sent on every request and each
  request is retried with exponential back-off.
* ``read_exported_hits`` reads hits already exported as JSON lines (``{"_id", "_source"}``)
  with a declared schema and applies the same query as DataFrame filters.

Both land the raw post table: the eight raw columns, ``created_at`` still the server's string.
"""

from __future__ import annotations

import base64
import json
import random
import time
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from fedtox.operators import filters
from fedtox.schemas import STATUSES

RAW_COLUMNS = ("_id", "content", "crawled_from_instance", "instance", "is_local", "created_at", "sensitive", "spoiler_text")
RAW_SCHEMA = T.StructType([f for f in STATUSES.fields if f.name in RAW_COLUMNS])
SOURCE_SCHEMA = T.StructType([f for f in STATUSES.fields if f.name != "_id"])
HITS_SCHEMA = T.StructType([T.StructField("_id", T.StringType()), T.StructField("_source", SOURCE_SCHEMA)])


def study_query(hosts: list[str], after: str = filters.STUDY_START, before: str = filters.STUDY_END, lang: str = "en") -> dict:
    """The study's server-side query: created in ``[after, before]`` (both ends inclusive,
    one-second precision), crawled from a listed host, declared ``lang``, no boost, no media."""
    return {
        "bool": {
            "filter": [
                {"range": {"created_at": {"gte": after.replace(" ", "T"), "lte": before.replace(" ", "T")}}},
                {"terms": {"crawled_from_instance": list(hosts)}},
                {"term": {"language": lang}},
            ],
            "must_not": [{"exists": {"field": "reblog.id"}}, {"exists": {"field": "media_attachments.id"}}],
        }
    }


# ----------------------------------------------------------------------------------------------
# Live scan


def http_transport(url: str, body: dict, headers: dict[str, str], timeout: float = 60.0) -> tuple[int, dict]:
    """POST ``body`` as JSON and return ``(status, json)``."""
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, data=json.dumps(body).encode("utf-8"), method="POST", headers={"Content-Type": "application/json", **headers})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, json.loads(resp.read() or b"{}")
    except urllib.error.HTTPError as err:
        return err.code, {}


class SearchRequestError(RuntimeError):
    pass


def call_with_retries(transport: Callable[..., tuple[int, dict]], url: str, body: dict, headers: dict[str, str],
                      retries: int = 10, sleep: Callable[[float], None] = time.sleep, rand: Callable[[], float] = random.random) -> dict:
    """One request, retried on connection errors, throttling (429), server errors (5xx) and partial results, up to
    ``retries`` attempts in all, waiting ``2**i + U(0, 1)`` seconds between attempts."""
    last = None
    for attempt in range(retries):
        try:
            status, payload = transport(url, body, headers)
        except OSError as exc:
            status, payload, last = None, {}, exc
        if status is not None and 200 <= status < 300:
            if not payload.get("timed_out") and not (payload.get("_shards") or {}).get("failed"):
                return payload
            status, last = None, "partial result"
        if status is not None and status < 500 and status != 429:
            raise SearchRequestError(f"search request failed with HTTP {status}")
        last = last if status is None else f"HTTP {status}"
        if attempt + 1 < retries:
            sleep(2**attempt + rand())
    raise SearchRequestError(f"search request failed after {retries} attempts: {last}")


def _hit_row(hit: dict) -> tuple:
    src = hit.get("_source") or {}
    return tuple(hit.get("_id") if c == "_id" else src.get(c) for c in RAW_COLUMNS)


class _SliceReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport: Callable[..., tuple[int, dict]] | None = None,
                 sleep: Callable[[float], None] = time.sleep):
        self.options = options
        self.transport = transport
        self.sleep = sleep

    def _request(self, path: str, body: dict, node: int = 0) -> dict:
        hosts = [h.strip().rstrip("/") for h in self.options["hosts"].split(",") if h.strip()]
        headers = {}
        if self.options.get("user"):
            token = base64.b64encode(f"{self.options['user']}:{self.options.get('password', '')}".encode()).decode()
            headers["Authorization"] = f"Basic {token}"
        url = f"{hosts[node % len(hosts)]}/{path}"
        return call_with_retries(self.transport or http_transport, url, body, headers, int(self.options.get("retries", "10")), self.sleep)

    def partitions(self) -> list[InputPartition]:
        """One slice each of a point in time that all tasks share. Nobody knows which task is the last, so it is left
        to expire, ``keep_alive`` after the last request."""
        pit = self._request(f"{self.options['index']}/_pit?keep_alive={self.options.get('keep_alive', '5m')}", {})["id"]
        return [InputPartition((i, pit)) for i in range(int(self.options.get("slices", "8")))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        o, (own, pit) = self.options, partition.value
        slices, size = int(o.get("slices", "8")), int(o.get("page_size", "1000"))
        body: dict[str, Any] = {
            "size": size, "query": json.loads(o["query"]), "_source": list(RAW_COLUMNS[1:]), "sort": [{"_shard_doc": "asc"}], "track_total_hits": False,
        }
        if slices > 1:
            body["slice"] = {"id": own, "max": slices}
        while True:
            page = self._request("_search", {**body, "pit": {"id": pit, "keep_alive": o.get("keep_alive", "5m")}}, own)
            pit, hits = page.get("pit_id", pit), (page.get("hits") or {}).get("hits") or []
            for hit in hits:
                yield _hit_row(hit)
            if len(hits) < size:
                return
            body["search_after"] = hits[-1]["sort"]


class SearchIndexDataSource(DataSource):
    """``spark.read.format("searchindex")`` with options ``hosts`` (comma-separated base URLs),
    ``index`` (name or pattern), ``query`` (JSON), ``user``, ``password``, ``slices``,
    ``page_size``, ``retries`` and ``keep_alive``."""

    @classmethod
    def name(cls) -> str:
        return "searchindex"

    def schema(self) -> T.StructType:
        return RAW_SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _SliceReader(dict(self.options))


def read_search_index(spark: SparkSession, index: str, hosts: list[str], auth: tuple[str, str] | None, query: dict, slices: int = 8, retries: int = 10) -> DataFrame:
    """The raw post table scanned from a live index, ``slices`` tasks in parallel."""
    spark.dataSource.register(SearchIndexDataSource)
    reader = spark.read.format("searchindex").option("hosts", ",".join(hosts)).option("index", index)
    reader = reader.option("query", json.dumps(query)).option("slices", str(slices)).option("retries", str(retries))
    if auth:
        reader = reader.option("user", auth[0]).option("password", auth[1])
    return reader.load()


# ----------------------------------------------------------------------------------------------
# Exported hits


def apply_study_query(hits: DataFrame, hosts: DataFrame, after: str = filters.STUDY_START, before: str = filters.STUDY_END, lang: str = "en") -> DataFrame:
    """The study query over flattened hits, as Spark filters; the raw columns of the kept hits."""
    kept = hits.transform(filters.filter_declared_language, lang).transform(filters.drop_reblogs).transform(filters.drop_media_posts)
    kept = filters.filter_instances(kept, hosts)
    return filters.filter_date_range(kept, after, before).select(*RAW_COLUMNS)


def read_exported_hits(spark: SparkSession, path: str, hosts: DataFrame, after: str = filters.STUDY_START, before: str = filters.STUDY_END, lang: str = "en") -> DataFrame:
    """The raw post table from hits exported as JSON lines, the study query applied."""
    hits = spark.read.schema(HITS_SCHEMA).json(path)
    flat = hits.select("_id", "_source.*")
    return apply_study_query(flat, hosts, after, before, lang)
