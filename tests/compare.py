"""Row-multiset comparison of a Spark result with pandas rows."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of_pandas(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (v is pd.NaT or (isinstance(v, float) and math.isnan(v))) else v)
                         for v in rec))
    return out


def rows_of_spark(df, columns) -> list:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None):
    columns = list(columns or spark_df.columns)
    got = sorted(rows_of_spark(spark_df, columns), key=repr)
    want = sorted(rows_of_pandas(expected, columns), key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
