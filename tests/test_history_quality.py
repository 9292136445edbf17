"""Verdicts on history rows against a plain count, on small rows with orphans, late rows and repeats."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from riskweave.operators.history_quality import judged_rows
from riskweave.plans.profile_jobs import clean_history_tables_job
from riskweave.sources.tables import HISTORY_TABLES, load_table


def test_first_verdict_applies(spark):
    rows = [(1, -5, "a"), (1, -5, "a"), (1, -5, "A"), (1, 3, "a"), (1, 3, "a"), (9, 3, "a"), (None, None, None), (1, None, None)] + [
        (2, -1, None)
    ] * 4
    parents = spark.createDataFrame([(1,), (2,)], "id long")
    got = judged_rows(spark.createDataFrame(rows, "id long, day long, note string"), parents, "id", ["day"]).collect()
    assert {(r["id"], r["day"], r["note"], r["verdict"]): r["copies"] for r in got} == {
        (1, -5, "a", "clean"): 1,
        (1, -5, "a", "repeated"): 1,
        (1, -5, "A", "clean"): 1,
        (1, 3, "a", "after_application"): 2,
        (9, 3, "a", "no_parent"): 1,
        (None, None, None, "no_parent"): 1,
        (1, None, None, "clean"): 1,
        (2, -1, None, "clean"): 1,
        (2, -1, None, "repeated"): 3,
    }


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_counts_add_up_to_each_table(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    got = clean_history_tables_job(spark, folder).collect()
    totals = Counter()
    for r in got:
        totals[r["table_name"]] += r["rows"]
    assert len(got) == 24
    assert totals == {t: load_table(spark, folder, t).count() for t in HISTORY_TABLES}
