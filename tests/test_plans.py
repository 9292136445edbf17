"""Plan checks: the rollups stay JVM-side, prune columns at the scan and shuffle a bounded number of times."""

from __future__ import annotations

from riskweave.operators.history_features import feature_table, installment_features
from riskweave.plans.inputs import history_tables, training_spine
from riskweave.sources.tables import load_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan(spark, sf001):
    df = feature_table(training_spine(spark, sf001), history_tables(spark, sf001))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # one exchange per rollup step (two-step rollups and the distinct count add steps) and the joins
    assert plan.count("Exchange") <= 16


def test_instalment_scan_reads_only_needed_columns(spark, sf001):
    df = installment_features(load_table(spark, sf001, "installments_payments"))
    formatted = df._jdf.queryExecution().executedPlan().toString()
    assert "NUM_INSTALMENT_NUMBER" not in formatted
    assert "PythonUDF" not in formatted
