"""Compare a Spark result with rows from another engine as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def rowset(rows) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in rows)


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    return rel.select(*[f'"{c}"' for c in columns]).fetchall()


def assert_same_rows(spark_df, expected_rows) -> None:
    got = rowset(spark_df.collect())
    want = rowset(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"missing {list(missing)[:3]}; extra {list(extra)[:3]}"
    )
