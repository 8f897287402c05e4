"""Landed API pages: which are usable, how requests read, and their objects as rows.

Each landed page is one row: the request it belongs to, its offset, the HTTP
status and the raw body.  Bodies are parsed with ``from_json`` into an array
of structs whose fields are all strings, so fields match by key name in any
order, JSON nulls and absent keys become NULL, and a number keeps its JSON
text for a later, checked conversion.  Everything runs per page on the
executors; requests are grouped only to find where each one ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.values import parse_amount, parse_integer, parse_timestamp, too_long
from sparkmart.schemas import DELIVERY_FIELDS

COURIERS = "/couriers"
DELIVERIES = "/deliveries"
# JSON keys of a courier object and the staging column each one fills.
COURIER_KEYS = {"_id": "courier_id", "name": "name"}
ID_FIELDS = ["order_id", "delivery_id", "courier_id"]


def object_schema(endpoint: str) -> str:
    keys = list(COURIER_KEYS) if endpoint == COURIERS else DELIVERY_FIELDS
    return "array<struct<" + ",".join(f"`{k}`:string" for k in keys) + ">>"


# A number outside quotes, and before it everything that holds none.
BARE_NUMBER = (r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
               r'(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)')


def parsed_body(endpoint: str) -> Column:
    """The body's objects; numbers are read as text, in quotes, and so stay as written.

    The body is read as the only field of an object, so that whatever follows
    its array makes it invalid.
    """
    quoted = F.regexp_replace("body", F.lit(BARE_NUMBER), F.lit('$1"$2"'))
    return F.from_json(F.concat(F.lit('{"rows":'), quoted, F.lit("}")), f"struct<rows:{object_schema(endpoint)}>")["rows"]


def is_array_body(endpoint: str) -> Column:
    """True when the body is one JSON array of objects and nothing else.

    A body that closes the object around it too early cannot also be the one
    element of an array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    return F.coalesce(alone & parsed_body(endpoint).isNotNull(), F.lit(False))


def is_empty_body() -> Column:
    return F.coalesce((F.col("http_status") == 200) & F.col("body").rlike(r"^\s*\[\s*\]\s*$"), F.lit(False))


def is_usable(endpoint: str) -> Column:
    return (F.col("http_status") == 200) & is_array_body(endpoint)


def is_end_page(endpoint: str) -> Column:
    """An empty array ends every request; for deliveries, status 400 does too."""
    return is_empty_body() | (F.col("http_status") == 400) if endpoint == DELIVERIES else is_empty_body()


def page_objects(pages: DataFrame, endpoint: str) -> DataFrame:
    """One row per object of the endpoint's usable pages: page columns, ``position`` and raw fields."""
    usable = pages.where((F.col("endpoint") == endpoint) & is_usable(endpoint))
    exploded = usable.select(
        "page_id", "request_id", "page_offset", "fetched_at",
        F.posexplode(parsed_body(endpoint)).alias("position", "obj"),
    )
    return exploded.select("page_id", "request_id", "page_offset", "fetched_at",
                           F.col("position").cast("int").alias("position"), "obj.*")


def page_problems(pages: DataFrame) -> DataFrame:
    """Per page: 'status', 'body' or NULL (usable)."""
    body_ok = F.when(F.col("endpoint") == COURIERS, is_array_body(COURIERS)).otherwise(is_array_body(DELIVERIES))
    return pages.withColumn(
        "problem",
        F.when(F.col("http_status") != 200, F.lit("status")).when(~body_ok, F.lit("body")),
    )


def feed_page_errors(pages: DataFrame) -> DataFrame:
    """Pages the feed jobs cannot use: error statuses, bodies that are not arrays, unfinished requests.

    Request facts (has it ended, its last offset) come from a per-request
    aggregate joined back, so a request with millions of pages is never
    gathered into one task.
    """
    checked = page_problems(pages)
    ended = is_empty_body() | (F.col("http_status") == 400)
    requests = checked.groupBy("request_id").agg(
        F.max(ended.cast("int")).alias("_ended"), F.max("page_offset").alias("_last"))
    flagged = checked.join(requests, "request_id")
    problem = F.coalesce(
        F.col("problem"),
        F.when((F.col("_ended") == 0) & (F.col("page_offset") == F.col("_last")), F.lit("unfinished")),
    )
    return flagged.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "page_id", "request_id", "endpoint", "page_offset", "http_status", "problem")


def read_requests(pages: DataFrame, endpoint: str) -> DataFrame:
    """Pages a paging reader would read: each request in offset order up to its first end page.

    A request with an error status or a body that is not an array before its
    end contributes nothing.
    """
    of_endpoint = pages.where(F.col("endpoint") == endpoint)
    ended = is_end_page(endpoint)
    # One narrow row per request settles both where it ends and whether it failed before.
    requests = of_endpoint.groupBy("request_id").agg(
        F.min(F.when(ended, F.col("page_offset"))).alias("_end"),
        F.min(F.when(~ended & ~is_usable(endpoint), F.col("page_offset"))).alias("_bad"))
    read = requests.where(F.col("_bad").isNull() | (F.col("_bad") > F.col("_end")))
    return of_endpoint.join(read, "request_id").where(
        F.col("_end").isNull() | (F.col("page_offset") < F.col("_end"))).drop("_end", "_bad")


def courier_feed_scan(pages: DataFrame) -> DataFrame:
    """Courier objects as a paging reader sees them, one row per object."""
    objs = page_objects(read_requests(pages, COURIERS), COURIERS)
    return objs.select("request_id", "page_offset", "position",
                       F.col("_id").alias("courier_id"), "name")


def delivery_feed_scan(pages: DataFrame) -> DataFrame:
    """Delivery objects as a paging reader sees them, nine fields as text."""
    objs = page_objects(read_requests(pages, DELIVERIES), DELIVERIES)
    return objs.select("request_id", "page_offset", "position", *DELIVERY_FIELDS)


def typed_deliveries(objects: DataFrame) -> DataFrame:
    """Delivery objects converted to staging types.

    Adds ``bad_fields`` (sorted names of fields whose present value did not
    convert or is out of range) and ``problems`` (field → rule) for
    quarantine reasons; ids and address stay text as sent.
    """
    order_ts, order_ts_p = parse_timestamp(F.col("order_ts"))
    delivery_ts, delivery_ts_p = parse_timestamp(F.col("delivery_ts"))
    rate, rate_p = parse_integer(F.col("rate"))
    amount, amount_p = parse_amount(F.col("sum"))
    tip, tip_p = parse_amount(F.col("tip_sum"))
    problems = {"delivery_ts": delivery_ts_p, "order_ts": order_ts_p, "rate": rate_p, "sum": amount_p,
                "tip_sum": tip_p}
    bad = F.filter(
        F.array(*[F.when(p.isNotNull(), F.lit(name)) for name, p in sorted(problems.items())]),
        lambda x: x.isNotNull(),
    )
    long_ids = F.filter(
        F.array(*[F.when(too_long(F.col(c)), F.lit(c)) for c in ID_FIELDS]), lambda x: x.isNotNull())
    return objects.select(
        *[c for c in objects.columns if c not in DELIVERY_FIELDS],
        "order_id", order_ts.alias("order_ts"), "delivery_id", "courier_id", "address",
        delivery_ts.alias("delivery_ts"), rate.alias("rate"), amount.alias("sum"), tip.alias("tip_sum"),
        bad.alias("bad_fields"),
        long_ids.alias("long_ids"),
        F.create_map(*[x for name, p in problems.items() for x in (F.lit(name), p)]).alias("problems"),
    )


def json_pages_to_rows(pages: DataFrame) -> DataFrame:
    """Every usable /deliveries page decoded into typed rows, with the fields that failed."""
    typed = typed_deliveries(page_objects(pages, DELIVERIES))
    return typed.select("page_id", "position", *DELIVERY_FIELDS, "bad_fields")


def request_outcomes(pages: DataFrame, endpoint: str) -> DataFrame:
    """Per request its bounds and whether it succeeded: reached its end with no unusable page before."""
    ended = is_end_page(endpoint)
    end = F.min(F.when(ended, F.col("page_offset")))
    bad = F.min(F.when(~ended & ~is_usable(endpoint), F.col("page_offset")))
    return pages.where(F.col("endpoint") == endpoint).groupBy("request_id").agg(
        F.max("request_from").alias("request_from"), F.max("request_to").alias("request_to"),
        F.coalesce(end.isNotNull() & (bad.isNull() | (bad > end)), F.lit(False)).alias("succeeded"))


def quarantine_report(pages: DataFrame) -> DataFrame:
    """Pages and objects that staging quarantines, per feed, landed day and reason."""
    landed = ["page_id", "endpoint", F.to_date("fetched_at").alias("landed_day"), "request_id"]
    page_reason = F.when(F.col("problem") == "status", F.concat(F.lit("status "), F.col("http_status").cast("string"))
                         ).otherwise(F.col("problem"))
    bad_pages = page_problems(pages).where(F.col("problem").isNotNull()).select(
        *landed, page_reason.alias("reason"), F.lit(0).alias("objects"))
    typed = typed_deliveries(page_objects(pages, DELIVERIES)).withColumn("endpoint", F.lit(DELIVERIES))
    kinds = F.map_values("problems")
    reason = (F.when(F.size("long_ids") > 0, "too_long").when(F.array_contains(kinds, "unparsable"), "unparsable")
              .when(F.array_contains(kinds, "out_of_range"), "out_of_range"))
    couriers = page_objects(pages, COURIERS).withColumn("endpoint", F.lit(COURIERS))
    bad_objects = typed.select(*landed, reason.alias("reason"), F.lit(1).alias("objects")).unionByName(
        couriers.select(*landed, F.when(too_long(F.col("_id")), "too_long").alias("reason"), F.lit(1).alias("objects"))
    ).where(F.col("reason").isNotNull())
    return bad_pages.unionByName(bad_objects).groupBy("endpoint", "landed_day", "reason").agg(
        F.countDistinct("page_id").alias("pages"), F.sum("objects").alias("objects"),
        F.array_sort(F.collect_set("request_id")).alias("request_ids"))
