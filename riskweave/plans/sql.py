"""Reference SQL kept beside the jobs, as an independent statement of their results.

Each `.sql` file in this folder states one job's result in plain SQL over the
raw tables registered as views under their own names. Tests run it with
DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("riskweave.plans").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name.removesuffix(".sql") for p in resources.files("riskweave.plans").iterdir() if p.name.endswith(".sql")
    )


FEATURE_TABLE_PARTS = (
    "bureau_applicant_features",
    "previous_application_features",
    "pos_cash_features",
    "credit_card_features",
    "installment_features",
)


def feature_table_sql(spine: str) -> str:
    """The feature table stated in SQL: the spine, cleaned, left-joined to the five feature queries."""
    ctes = ",\n".join(f"f{i} AS (\n{reference_sql(name)}\n)" for i, name in enumerate(FEATURE_TABLE_PARTS))
    cols = ", ".join(f"f{i}.* EXCLUDE (SK_ID_CURR)" for i in range(len(FEATURE_TABLE_PARTS)))
    joins = "\n".join(
        f"LEFT JOIN f{i} ON s.SK_ID_CURR = f{i}.SK_ID_CURR" for i in range(len(FEATURE_TABLE_PARTS))
    )
    return (
        f"WITH {ctes}\n"
        "SELECT s.* REPLACE (CASE WHEN s.DAYS_EMPLOYED = 365243 THEN NULL ELSE s.DAYS_EMPLOYED END "
        f"AS DAYS_EMPLOYED), {cols}\nFROM {spine} s\n{joins}"
    )


def raw_profile_sql(name: str) -> str:
    """A profile statement over all eight raw tables, with the shared value and type views inlined."""
    body = "\n".join(line for line in reference_sql(name).splitlines() if not line.startswith("--")).strip()
    head = (
        f"WITH raw_values AS (\n{reference_sql('raw_table_values')}\n),\n"
        f"raw_columns AS (\n{reference_sql('raw_table_columns')}\n)"
    )
    if body.upper().startswith("WITH "):
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"


def training_fit_sql(name: str) -> str:
    """A preprocessing statement over the training feature table, with the shared fit views inlined."""
    body = "\n".join(line for line in reference_sql(name).splitlines() if not line.startswith("--")).strip()
    shared = "\n".join(line for line in reference_sql("training_columns").splitlines() if not line.startswith("--"))
    head = f"WITH ft AS (\n{feature_table_sql('application_train')}\n),\n{shared}"
    if body.upper().startswith("WITH "):
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"


def feature_description_sql(name: str = "describe_feature_names") -> str:
    """The feature-description statement with the feature table and the parsed glossary inlined."""
    body = "\n".join(line for line in reference_sql(name).splitlines() if not line.startswith("--")).strip()
    head = (
        f"WITH ft AS (\n{feature_table_sql('application_train')}\n),\n"
        f"gl AS (\n{reference_sql('parse_feature_dictionary')}\n)"
    )
    if body.upper().startswith("WITH "):
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"
