"""Feed decoding checked against a plain-Python reading of the same pages."""

import datetime as dt
import json
import os
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from sparkmart.plans import jobs
from sparkmart.schemas import DELIVERY_FIELDS
from tests.compare import assert_same_rows

TS = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
NUM = re.compile(r"^-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def raw(value):
    """JSON value as the decoder sees it: strings as-is, numbers as their text."""
    if value is None:
        return None
    if isinstance(value, tuple):
        return value[1]
    if isinstance(value, bool):
        return "true" if value else "false"
    return value


def load(body):
    try:
        data = json.loads(body, parse_float=lambda s: ("n", s), parse_int=lambda s: ("n", s))
    except ValueError:
        return None
    if not isinstance(data, list) or not all(isinstance(o, dict) for o in data):
        return None
    return data


def to_ts(text):
    if text is None:
        return None, False
    if not TS.match(text):
        return None, True
    try:
        return dt.datetime.fromisoformat(text.replace("T", " ")), False
    except ValueError:
        return None, True


def to_int(text):
    if text is None:
        return None, False
    if re.match(r"^-?\d+$", text) and -2**31 <= int(text) < 2**31:
        return int(text), False
    return None, True


def to_amount(text):
    if text is None:
        return None, None
    if not NUM.match(text):
        return None, "unparsable"
    try:
        v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, "out_of_range"
    if abs(v) > Decimal("999999999999.99"):
        return None, "out_of_range"
    return v, None


def pages(scale):
    return pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "feed_pages.parquet"))


def expected_rows(scale):
    out = []
    for p in pages(scale).itertuples():
        data = load(p.body)
        if p.endpoint != "/deliveries" or p.http_status != 200 or data is None:
            continue
        for pos, obj in enumerate(data):
            v = {k: raw(obj.get(k)) for k in DELIVERY_FIELDS}
            bad = []
            ots, b1 = to_ts(v["order_ts"])
            dts, b2 = to_ts(v["delivery_ts"])
            rate, b3 = to_int(v["rate"])
            amount, b4 = to_amount(v["sum"])
            tip, b5 = to_amount(v["tip_sum"])
            for name, flag in [("delivery_ts", b2), ("order_ts", b1), ("rate", b3), ("sum", b4), ("tip_sum", b5)]:
                if flag:
                    bad.append(name)
            out.append(dict(page_id=p.page_id, position=pos, order_id=v["order_id"], order_ts=ots,
                            delivery_id=v["delivery_id"], courier_id=v["courier_id"], address=v["address"],
                            delivery_ts=dts, rate=rate, sum=amount, tip_sum=tip, bad_fields=sorted(bad)))
    return pd.DataFrame(out)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_json_pages_to_rows(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(jobs.run_json_pages_to_rows(spark, folder), expected_rows(scale))


def scan(scale, endpoint):
    df = pages(scale)
    df = df[df.endpoint == endpoint]
    out = []
    for rid, req in df.groupby("request_id"):
        rows, failed = [], False
        for p in req.sort_values("page_offset").itertuples():
            data = load(p.body) if p.http_status == 200 else None
            if (p.http_status == 200 and data == []) or (endpoint == "/deliveries" and p.http_status == 400):
                break
            if data is None:
                failed = True
                break
            for pos, obj in enumerate(data):
                if endpoint == "/couriers":
                    rows.append(dict(request_id=rid, page_offset=p.page_offset, position=pos,
                                     courier_id=raw(obj.get("_id")), name=raw(obj.get("name"))))
                else:
                    rows.append(dict(request_id=rid, page_offset=p.page_offset, position=pos,
                                     **{k: raw(obj.get(k)) for k in DELIVERY_FIELDS}))
        if not failed:
            out.extend(rows)
    return pd.DataFrame(out)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_feed_scans(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(jobs.run_courier_feed_scan(spark, folder), scan(scale, "/couriers"))
    assert_same_rows(jobs.run_delivery_feed_scan(spark, folder), scan(scale, "/deliveries"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_feed_page_errors(spark, scale):
    df = pages(scale)
    out = []
    ended = {}
    for p in df.itertuples():
        data = load(p.body) if p.http_status == 200 else None
        end = (p.http_status == 200 and data == []) or p.http_status == 400
        ended[p.request_id] = ended.get(p.request_id, False) or end
    last = df.groupby("request_id").page_offset.max().to_dict()
    for p in df.itertuples():
        problem = None
        if p.http_status != 200:
            problem = "status"
        elif load(p.body) is None:
            problem = "body"
        elif not ended[p.request_id] and p.page_offset == last[p.request_id]:
            problem = "unfinished"
        if problem:
            out.append(dict(page_id=p.page_id, request_id=p.request_id, endpoint=p.endpoint,
                            page_offset=p.page_offset, http_status=p.http_status, problem=problem))
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(jobs.run_feed_page_errors(spark, folder), pd.DataFrame(out))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_check_domains(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    out = []
    for table, cols in [("stg_couriers", ["courier_id"]), ("stg_deliveries", ["order_id", "delivery_id", "courier_id"])]:
        t = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
        for c in cols:
            for i, v in zip(t.id, t[c]):
                if v is not None and len(v) > 30:
                    out.append(dict(source=table, row_key=i, position=None, column_name=c, value=v, rule="too_long"))
    for p in pages(scale).itertuples():
        data = load(p.body)
        if p.http_status != 200 or data is None:
            continue
        for pos, obj in enumerate(data):
            if p.endpoint == "/couriers":
                v = raw(obj.get("_id"))
                if v is not None and len(v) > 30:
                    out.append(dict(source="feed_pages", row_key=p.page_id, position=pos, column_name="_id", value=v, rule="too_long"))
                continue
            for c in DELIVERY_FIELDS:
                v = raw(obj.get(c))
                rule = None
                if v is None:
                    continue
                if c in ("order_id", "delivery_id", "courier_id") and len(v) > 30:
                    rule = "too_long"
                elif c in ("order_ts", "delivery_ts") and to_ts(v)[1]:
                    rule = "unparsable"
                elif c == "rate" and to_int(v)[1]:
                    rule = "unparsable"
                elif c in ("sum", "tip_sum"):
                    rule = to_amount(v)[1]
                if rule:
                    out.append(dict(source="feed_pages", row_key=p.page_id, position=pos, column_name=c, value=v, rule=rule))
    assert_same_rows(jobs.run_check_domains(spark, folder), pd.DataFrame(out, columns=[
        "source", "row_key", "position", "column_name", "value", "rule"]))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_courier_name_drift(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    t = pd.read_parquet(os.path.join(folder, "stg_couriers.parquet"))
    t = t[t.courier_id.notna() & t.name.notna()].sort_values("id")
    norm = lambda s: re.sub(" +", " ", unicodedata.normalize("NFC", s).lower().strip())
    out = []
    for cid, g in t.groupby("courier_id"):
        if g.name.nunique() >= 2:
            out.append(dict(courier_id=cid, first_name=g.name.iloc[0], last_name=g.name.iloc[-1],
                            names=g.name.nunique(), normalized_names=g.name.map(norm).nunique()))
    assert_same_rows(jobs.run_courier_name_drift(spark, folder), pd.DataFrame(out, columns=[
        "courier_id", "first_name", "last_name", "names", "normalized_names"]))
