"""Catching up on the delivery feed: sending the planned requests and staging the orders they return."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.plans import loads
from sparkmart.schemas import DELIVERY_FIELDS
from sparkmart.sources import feeds
from sparkmart.sources.feeds import DELIVERIES
from sparkmart.sources.tables import Warehouse

BOUNDS = ["request_from", "request_to"]


def catch_up_deliveries(wh: Warehouse, as_of, send: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Send every delivery request planned for ``as_of`` and stage the orders of those that succeed.

    ``send`` turns requests into their pages, as ``http_feed.send_requests``
    does.  An order that two requests return is staged twice; the fact load
    merges such copies.  Of a request that fails partway nothing is staged.
    It is listed in ``feed_quarantine``, and the next plan repeats it.

    Pages land before they are staged, and pages that landed earlier are staged
    before requests are planned, so after a stop another run goes on from there
    and sends no request again whose pages have landed.

    Returns the staged rows with their request's reason and bounds.
    """
    loads.stage_delivery_feed(wh)
    numbered = F.shiftrightunsigned(F.xxhash64(F.lit(uuid.uuid4().hex), "reason", *BOUNDS), 1)
    requests = loads.plan_feed_requests(wh, as_of).where(F.col("endpoint") == DELIVERIES).withColumn(
        "request_id", numbered).checkpoint(eager=True)
    # Kept, so that each request is sent once.
    pages = send(requests).checkpoint(eager=True)
    succeeded = feeds.request_outcomes(pages, DELIVERIES).where("succeeded").select("request_id")
    landed = pages.join(succeeded, "request_id", "left_semi").unionByName(
        _failures(requests.join(succeeded, "request_id", "left_anti"), pages)).checkpoint(eager=True)
    wh.append(landed, "feed_pages")
    staged = loads.stage_pages(wh, DELIVERIES, landed)
    ids = wh.read("feed_page_log").where("rows > 0").join(landed.select("page_id", "request_id"), "page_id").select(
        "request_id", F.explode(F.sequence("first_id", F.col("first_id") + F.col("rows") - 1)).alias("id"))
    return staged.join(ids, "id").join(requests, "request_id").select("reason", *BOUNDS, *DELIVERY_FIELDS)


def _failures(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """One page for each of the failed ``requests``: the first that cannot be used.

    Where the pages just stop, or there are none, its status is 0.
    """
    bad = ~feeds.is_end_page(DELIVERIES) & ~feeds.is_usable(DELIVERIES)
    page = F.struct("page_offset", "page_limit", "http_status", "fetched_at", "body")
    found = pages.groupBy("request_id").agg(F.coalesce(
        F.min_by(page, F.when(bad, F.col("page_offset"))),
        F.max_by(page.withField("http_status", F.lit(0)), "page_offset")).alias("page"))
    return requests.join(found, "request_id", "left").select(
        F.shiftrightunsigned(F.xxhash64("request_id"), 1).alias("page_id"), "request_id", "endpoint", *BOUNDS,
        F.lit("order_ts").alias("sort_field"), F.coalesce("page.page_offset", F.lit(0)).alias("page_offset"),
        "page.page_limit", F.coalesce("page.http_status", F.lit(0)).alias("http_status"),
        F.coalesce("page.fetched_at", F.localtimestamp()).alias("fetched_at"),
        F.coalesce("page.body", F.lit("")).alias("body"))
