"""Reading headed CSV files by column name with declared types, and partition-independent rollups."""

from __future__ import annotations

import os
import tempfile

from riskweave.operators.history_features import installment_features
from riskweave.sources.tables import load_applications, load_table, read_table
from tests.compare import _key


def test_csv_applications_by_name_with_nulls(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up application rows: columns out of the usual order, NA and empty fields, an extra column
    with open(os.path.join(folder, "application_train.csv"), "w") as fh:
        fh.write("TARGET,SK_ID_CURR,DAYS_EMPLOYED,NAME_CONTRACT_TYPE,AMT_CREDIT,EXTRA_NOTE\n")
        fh.write("1,100001,365243,Cash loans,1000.5,x\n")
        fh.write("0,100002,NA,,NA,\n")
        fh.write('0,100003,-200,"Revolving, loans",2000,y\n')
    df = load_applications(spark, folder, "application_train", fmt="csv")
    types = dict(df.dtypes)
    assert types["SK_ID_CURR"] == "bigint" and types["TARGET"] == "int" and types["DAYS_EMPLOYED"] == "double"
    assert types["AMT_CREDIT"] == "double" and types["EXTRA_NOTE"] == "string"
    rows = {r["SK_ID_CURR"]: r for r in df.collect()}
    assert rows[100001]["DAYS_EMPLOYED"] is None and rows[100003]["DAYS_EMPLOYED"] == -200.0
    assert rows[100002]["NAME_CONTRACT_TYPE"] is None and rows[100002]["AMT_CREDIT"] is None
    assert rows[100003]["NAME_CONTRACT_TYPE"] == "Revolving, loans"


def test_history_csv_keeps_declared_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "bureau_balance.csv"), "w") as fh:
        fh.write("STATUS,MONTHS_BALANCE,SK_ID_BUREAU,NOTE\nC,-1,5,a\nX,NA,5,b\n")
    df = read_table(spark, folder, "bureau_balance", fmt="csv")
    assert df.dtypes == [("SK_ID_BUREAU", "bigint"), ("MONTHS_BALANCE", "bigint"), ("STATUS", "string")]
    assert sorted((tuple(r) for r in df.collect()), key=lambda r: r[2]) == [(5, -1, "C"), (5, None, "X")]


def test_rollup_does_not_depend_on_partitioning(spark, odd):
    table = load_table(spark, odd, "installments_payments")
    a = sorted((tuple(r) for r in installment_features(table).collect()), key=_key)
    b = sorted((tuple(r) for r in installment_features(table.repartition(13, "NUM_INSTALMENT_VERSION")).collect()), key=_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (u == v) or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(v)))
