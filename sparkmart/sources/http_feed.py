"""Reading the paged delivery API into landed pages, in parallel on executors.

``FeedDataSource`` is a Spark Python data source (format ``"sparkmart_feed"``).
It returns one row per page request, in the landed-page shape (request,
offset, status, fetch time, raw body), which the staging jobs decode.

* ``/couriers`` is sorted by ``_id`` and paged by offset: partition *i* of *n*
  requests offsets *i*, *i + n*, ... (times the page size, from
  ``start_offset`` on) until its first empty page.
* ``/deliveries`` is requested between ``start`` and ``end``: the range is cut
  into ``slices`` time slices read in parallel, each paged from offset 0 until
  an empty page.  Slice bounds overlap by their shared second, so an order on
  a bound may arrive twice; staging keeps both and the loads merge exact
  copies.

The fetcher is injectable: any picklable callable ``fetch(url, params,
headers) -> (status, body)``.  The default uses ``urllib`` with a timeout and
retries server errors.  A status other than 200 fails the read, except 400
when ``empty_on_400`` is set (the API's end-of-data answer).

``send_requests`` reads planned requests instead.  It returns the page a
request fails at like any other, so that the other requests go on.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sparkmart.schemas import FEED_PAGES, struct

PAGE_SIZE = 50


def http_fetch(url: str, params: dict, headers: dict, timeout: float = 30.0, retries: int = 3):
    """GET ``url`` with query ``params``; returns ``(status, body)``, retrying 5xx answers."""
    query = urllib.parse.urlencode(params)
    request = urllib.request.Request(f"{url}?{query}", headers=headers)
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(request, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            if err.code < 500 or attempt == retries:
                return err.code, err.read().decode("utf-8", "replace")
        time.sleep(2 ** attempt)
    raise RuntimeError("unreachable")


def number_of(*parts) -> int:
    """A 63-bit number for a request or page, different for every read, endpoint and place in it."""
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), digest_size=8).digest()) >> 1


class FeedPartition(InputPartition):
    def __init__(self, index: int, request_id: int, request_from: str | None, request_to: str | None,
                 stride: int, first: int):
        super().__init__(index)
        self.request_id = request_id
        self.request_from = request_from
        self.request_to = request_to
        self.stride = stride
        self.first = first


class FeedReader(DataSourceReader):
    def __init__(self, options: dict, fetch=None):
        self.url = options["url"].rstrip("/")
        self.endpoint = options.get("endpoint", "/deliveries")
        self.page_size = int(options.get("page_size", PAGE_SIZE))
        self.slices = int(options.get("slices", 8))
        self.start = options.get("start")
        self.end = options.get("end")
        self.headers = json.loads(options.get("headers", "{}"))
        self.empty_on_400 = options.get("empty_on_400", "false").lower() == "true"
        self.start_offset = int(options.get("start_offset", "0"))
        self.fetch = fetch or http_fetch

    def partitions(self):
        n = self.slices
        # Planned once per read, so a repeated task gives its pages the same ids.
        run = uuid.uuid4().hex
        if self.endpoint == "/couriers":
            return [FeedPartition(i, number_of(run, self.endpoint, i), None, None, n, i) for i in range(n)]
        start = dt.datetime.fromisoformat(self.start)
        end = dt.datetime.fromisoformat(self.end)
        step = (end - start) / n
        parts = []
        for i in range(n):
            lo = start + step * i
            hi = end if i == n - 1 else start + step * (i + 1)
            parts.append(FeedPartition(i, number_of(run, self.endpoint, i), lo.strftime("%Y-%m-%d %H:%M:%S"),
                                       hi.strftime("%Y-%m-%d %H:%M:%S"), 1, 0))
        return parts

    def pages(self, partition: FeedPartition):
        """The partition's pages up to its first empty one or the first with another status than 200."""
        sort_field = "_id" if self.endpoint == "/couriers" else "order_ts"
        bounds = {"from": partition.request_from, "to": partition.request_to}
        for k in itertools.count():
            offset = self.start_offset + (partition.first + k * partition.stride) * self.page_size
            params = {"sort_field": sort_field, "sort_direction": "asc", "limit": self.page_size, "offset": offset}
            params.update({name: bound for name, bound in bounds.items() if bound is not None})
            status, body = self.fetch(f"{self.url}{self.endpoint}", params, self.headers)
            fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield (number_of(partition.request_id, offset), partition.request_id, self.endpoint, partition.request_from,
                   partition.request_to, sort_field, offset, self.page_size, status, fetched, body)
            if status != 200 or body.strip() == "[]":
                return

    def read(self, partition: FeedPartition):
        for page in self.pages(partition):
            yield page
            offset, status = page[6], page[8]
            if status != 200 and not (status == 400 and self.empty_on_400):
                raise RuntimeError(f"{self.endpoint} offset {offset}: HTTP {status}")


def send_requests(requests: DataFrame, url: str, headers: dict | None = None, page_size: int = PAGE_SIZE,
                  lanes: int = 8, fetch=None) -> DataFrame:
    """The landed pages of planned requests, which have a ``request_id``, an endpoint, bounds and a first offset.

    Each request is read in ``lanes`` that ask for every so many-th page, so a
    long one is spread over tasks.  Reading the result again sends the requests
    again.
    """
    names = struct(FEED_PAGES).names

    def read_lanes(batches):
        for batch in batches:
            for r in batch.itertuples():
                reader = FeedReader({"url": url, "endpoint": r.endpoint, "page_size": page_size,
                                     "start_offset": r.start_offset, "headers": json.dumps(headers or {})}, fetch)
                for page in reader.pages(FeedPartition(r.lane, r.request_id, r.request_from, r.request_to, lanes, r.lane)):
                    yield pd.DataFrame([page], columns=names)

    lane = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")
    return requests.select("request_id", "endpoint", "request_from", "request_to", "start_offset", lane).repartition(
        requests.sparkSession.sparkContext.defaultParallelism).mapInPandas(read_lanes, FEED_PAGES)


class FeedDataSource(DataSource):
    """Options: url, endpoint, page_size, slices, start, end (deliveries), start_offset (couriers), headers (JSON), empty_on_400."""

    @classmethod
    def name(cls):
        return "sparkmart_feed"

    def schema(self):
        return FEED_PAGES

    def reader(self, schema):
        return FeedReader(self.options)
