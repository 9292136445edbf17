"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
    "feature_dictionary",
)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9, ordered=False):
    cols, expected = run_sql(folder, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (list(spark_df.columns), cols)
    assert len(got_rows) == len(expected), (len(got_rows), len(expected))
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got_rows, expected):
        for name, a, b in zip(cols, g, e):
            if a is None or b is None:
                assert a is None and b is None, (name, g, e)
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (name, a, b, g[:2])
            else:
                assert a == b, (name, a, b, g[:2])
