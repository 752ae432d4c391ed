"""Order-independent comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, digits: int = 6) -> list:
    return sorted((tuple(_norm(x, digits) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 6) -> None:
    got = spark_df.collect()
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert spark_df.columns == names
    assert len(got) == len(want)
    a, b = rows_of(got, digits), rows_of(want, digits)
    if a != b:
        # Allow last-digit differences from summation order: compare with a relative tolerance.
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-5), (x, y)
                else:
                    assert u == v, (x, y)
