"""Profiling reports against their reference SQL, and the exact quantile methods against each other."""

from __future__ import annotations

import random

import pytest

from riskweave.operators import quantiles
from riskweave.operators.quantiles import exact_quantiles, table_quantiles
from riskweave.plans import feature_jobs as fj
from riskweave.plans import profile_jobs as pj
from riskweave.plans.sql import raw_profile_sql, reference_sql
from tests.compare import assert_same_rows

RAW_PROFILE_JOBS = {
    "column_type_summary": pj.column_type_summary_job,
    "missing_value_report": pj.missing_value_report_job,
    "numeric_summary_stats": pj.numeric_summary_stats_job,
    "numeric_histogram": pj.numeric_histogram_job,
    "category_value_counts": pj.category_value_counts_job,
    "boxplot_summary": pj.boxplot_summary_job,
}
PLAIN_JOBS = {
    "target_class_balance": pj.target_class_balance_job,
    "history_after_application_check": pj.history_after_application_job,
    "payment_delay_distribution": pj.payment_delay_distribution_job,
    "payment_delay_density": pj.payment_delay_density_job,
    "client_id_list": pj.client_id_list_job,
    "parse_feature_dictionary": pj.parse_feature_dictionary_job,
    "card_balance_trend_slope": fj.card_balance_trend_job,
    "decayed_late_payment_rate": fj.decayed_late_payment_job,
}


@pytest.mark.parametrize("name", sorted(RAW_PROFILE_JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same_rows(RAW_PROFILE_JOBS[name](spark, path), path, raw_profile_sql(name), rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("name", sorted(PLAIN_JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same_rows(PLAIN_JOBS[name](spark, path), path, reference_sql(name), rel=1e-7, abs_tol=1e-9)


def test_quantiles_equal_sorted_values(spark, monkeypatch):
    """Made up for the test: ties, nulls, both zeros, tiny and huge values, infinities, one value, none."""
    monkeypatch.setattr(quantiles, "ROWS_AT_ONCE", 700)
    draw = random.Random(3)
    columns = {
        "few": [float(i % 97) if i % 11 else None for i in range(6000)],
        "real": [draw.gauss(0, 1e3) for _ in range(6000)],
        "wide": [draw.choice([-1, 1]) * 10.0 ** draw.randint(-300, 300) for _ in range(6000)],
        "near": [1.0 + draw.randint(0, 9) * 2.0**-52 for _ in range(6000)],
        "rare": [None] * 5998 + [float("-inf"), 5e-324],
        "zero": [draw.choice([0.0, -0.0, -5e-324]) for _ in range(6000)],
        "none": [None] * 6000,
        "one": [None] * 5999 + [7.5],
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(5)
    probs, counts = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0], {}
    got = exact_quantiles(df, list(columns), probs, counts=counts)
    for c, values in columns.items():
        values = sorted(x for x in values if x is not None)
        assert counts[c] == len(values)
        for p in probs:
            if not values:
                assert got[(c, p)] is None
                continue
            at = p * (len(values) - 1)
            low, high = values[int(at)], values[min(int(at) + 1, len(values) - 1)]
            assert got[(c, p)] == (low if low == high or at == int(at) else pytest.approx(low + (at - int(at)) * (high - low), rel=1e-12, nan_ok=True)), (c, p)


def test_quantiles_of_several_tables_and_odd_names(spark):
    df = spark.createDataFrame([(x, int(x)) for x in [1.0, 2.0, 3.0, 4.0, 10.0, 50.0]], "`x.y` double, n int")
    got, counts = table_quantiles({"a": (df, ["x.y", "n"]), "b": (df.where("n > 3"), ["n"]), "c": (df.where("n > 99"), ["n"])}, [0.25, 0.5])
    assert (got[("a", "x.y", 0.25)], got[("a", "n", 0.5)], got[("b", "n", 0.5)], got[("c", "n", 0.5)]) == (2.25, 3.5, 10.0, None)
    assert counts == {("a", "x.y"): 6, ("a", "n"): 6, ("b", "n"): 3, ("c", "n"): 0}
    assert table_quantiles({}, [0.5]) == ({}, {})


def test_approximate_quartiles_are_close_ranks(spark, sf001):
    import duckdb

    df = pj.approximate_quartile_job(spark, sf001)
    con = duckdb.connect()
    for r in df.where("table_name = 'installments_payments'").collect():
        values = sorted(
            x[0]
            for x in con.execute(
                f"SELECT CAST({r['column_name']} AS DOUBLE) FROM '{sf001}/installments_payments.parquet' "
                f"WHERE {r['column_name']} IS NOT NULL"
            ).fetchall()
        )
        n = len(values)
        assert r["count"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert q in values
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_descriptions_match_sql(spark, request, folder):
    from riskweave.plans.sql import feature_description_sql

    path = request.getfixturevalue(folder)
    assert_same_rows(pj.describe_feature_names_job(spark, path), path, feature_description_sql())
