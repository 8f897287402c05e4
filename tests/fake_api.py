"""A made-up paged API, served in-process for the feed reader's tests."""

import json

# Made-up couriers and deliveries for the test.
COURIERS = [{"_id": f"c{n:04d}", "name": f"Courier {n}"} for n in range(137)]
DELIVERIES = [
    {"order_id": f"o{n:05d}", "order_ts": f"2026-12-01 {n // 60 % 24:02d}:{n % 60:02d}:00.500000",
     "delivery_id": f"d{n:05d}", "courier_id": f"c{n % 137:04d}", "address": "addr", "delivery_ts": None,
     "rate": 5, "sum": 100 + n, "tip_sum": 1}
    for n in range(0, 1400, 7)
]


def fetch(url, params, headers):
    offset, limit = int(params["offset"]), int(params["limit"])
    if url.endswith("/couriers"):
        rows = sorted(COURIERS, key=lambda r: r["_id"])
    else:
        lo, hi = params["from"], params["to"]
        rows = sorted((r for r in DELIVERIES if lo <= r["order_ts"][:19] <= hi), key=lambda r: r["order_ts"])
    return 200, json.dumps(rows[offset:offset + limit])


def fetch_ending_400(url, params, headers):
    """Like fetch, but answers 400 instead of an empty page past the last row."""
    status, body = fetch(url, params, headers)
    if body == "[]":
        return 400, json.dumps({"message": "offset is out of range"})
    return status, body


def fetch_failing(url, params, headers):
    """A server error on the second page of every request."""
    if int(params["offset"]) > 0:
        return 500, json.dumps({"message": "Internal Server Error"})
    return fetch(url, params, headers)
