"""Jobs that profile the eight raw input tables and the glossary."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import glossary, profile
from riskweave.operators.history_quality import VERDICTS, judged_rows
from riskweave.plans.inputs import raw_tables, training_spine
from riskweave.session import work_folder
from riskweave.sources.tables import HISTORY_TABLES, RAW_TABLES, client_ids, load_table

# Offsets checked for history dated after the application.
OFFSET_CHECKS = [
    ("bureau", "DAYS_CREDIT"),
    ("bureau_balance", "MONTHS_BALANCE"),
    ("previous_application", "DAYS_DECISION"),
    ("pos_cash_balance", "MONTHS_BALANCE"),
    ("credit_card_balance", "MONTHS_BALANCE"),
    ("installments_payments", "DAYS_INSTALMENT"),
    ("installments_payments", "DAYS_ENTRY_PAYMENT"),
]


def _all(spark: SparkSession, folder: str):
    return raw_tables(spark, folder, RAW_TABLES)


def column_type_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the eight input tables with its type and kind."""
    return profile.column_type_summary(spark, _all(spark, folder))


def missing_value_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Columns with missing values per table, most missing first."""
    return profile.missing_value_report(_all(spark, folder))


def numeric_summary_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Moments, extremes and exact quartiles of every numeric column."""
    return profile.numeric_summary_stats(spark, _all(spark, folder))


def numeric_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width bins for every numeric column."""
    return profile.numeric_histogram(_all(spark, folder))


def category_value_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Value counts of every text column, null included."""
    return profile.category_value_counts(_all(spark, folder))


def boxplot_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Box-and-whisker statistics of every numeric column."""
    return profile.boxplot_summary(spark, _all(spark, folder))


def approximate_quartile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of every numeric column, for very large inputs."""
    return profile.approximate_quartiles(_all(spark, folder))


def target_class_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of defaults and non-defaults among labelled applicants."""
    return profile.class_balance(load_table(spark, folder, "application_train"))


def history_after_application_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leakage check: history rows dated after the application, per table and offset column."""
    tables = {t: load_table(spark, folder, t) for t in {t for t, _ in OFFSET_CHECKS}}
    return profile.offset_check(tables, OFFSET_CHECKS)


def clean_history_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check every history row before any rollup, write each table's rows by verdict, and count them.

    Each table goes to a folder of its own, with its clean rows in `verdict=clean`. `copies` says how many input rows a
    written row stands for.
    """
    ids = [load_table(spark, folder, t).select("SK_ID_CURR") for t in ("application_train", "application_test")]
    applicants = ids[0].union(ids[1]).where("SK_ID_CURR is not null").distinct()
    output, judged = work_folder(spark, "clean-history"), {}
    for table in HISTORY_TABLES:  # bureau comes before its monthly balances
        key, parents = "SK_ID_CURR", applicants
        if table == "bureau_balance":
            key, parents = "SK_ID_BUREAU", judged["bureau"].where("verdict = 'clean' and SK_ID_BUREAU is not null")
            parents = parents.select(key).distinct()
        offsets = [column for name, column in OFFSET_CHECKS if name == table]
        path = os.path.join(output, table)
        found = judged_rows(load_table(spark, folder, table), parents, key, offsets)
        found.write.partitionBy("verdict").parquet(path)
        judged[table] = spark.read.schema(found.schema).parquet(path)
    counts = [rows.select(F.lit(t).alias("table_name"), "verdict", "copies") for t, rows in judged.items()]
    grid = spark.createDataFrame([(t, v, 0) for t in judged for v in VERDICTS], "table_name string, verdict string, copies bigint")
    return reduce(DataFrame.unionByName, counts, grid).groupBy("table_name", "verdict").agg(F.sum("copies").alias("rows"))


def raw_payment_delay(spark: SparkSession, folder: str) -> DataFrame:
    inst = load_table(spark, folder, "installments_payments")
    return inst.select((F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("delay"))


def payment_delay_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of raw payment delay (entry day minus due day) over all instalments."""
    return profile.value_distribution(raw_payment_delay(spark, folder), "delay")


def payment_delay_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of raw payment delay on a 200-point grid."""
    return profile.gaussian_density(raw_payment_delay(spark, folder), "delay")


def client_id_list_job(spark: SparkSession, folder: str) -> DataFrame:
    """Applicant ids available for lookup."""
    return client_ids(load_table(spark, folder, "application_train"))


def parse_feature_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The glossary parsed into one description per name."""
    return glossary.parse_feature_dictionary(load_table(spark, folder, "feature_dictionary"))


def describe_feature_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """A business description for every column of the training feature table."""
    from riskweave.operators.history_features import feature_table
    from riskweave.plans.inputs import history_tables

    columns = feature_table(training_spine(spark, folder), history_tables(spark, folder)).columns
    parsed = glossary.parse_feature_dictionary(load_table(spark, folder, "feature_dictionary"))
    return glossary.describe_columns(spark, columns, parsed)


def profile_input_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory profile of all eight inputs in one long table of named statistics.

    Rows are (report, table_name, column_name, item, value): types, missing
    counts, summary statistics, target balance, category counts and box
    statistics, each as text so that one table can hold them all.
    """
    tables = _all(spark, folder)
    stats = profile.column_statistics(tables)

    def longify(df: DataFrame, report: str, item_cols: list[str], value_cols: list[str]) -> DataFrame:
        items = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in item_cols]) if item_cols else F.lit("")
        return df.select(
            F.lit(report).alias("report"),
            F.col("table_name") if "table_name" in df.columns else F.lit("application_train").alias("table_name"),
            F.col("column_name") if "column_name" in df.columns else F.lit("TARGET").alias("column_name"),
            items.alias("item"),
            F.explode(F.array(*[F.struct(F.lit(v).alias("stat"), F.col(v).cast("string").alias("value")) for v in value_cols])).alias("e"),
        ).select("report", "table_name", "column_name", F.concat_ws(":", "item", "e.stat").alias("item"), F.col("e.value").alias("value"))

    parts = [
        longify(profile.column_type_summary(spark, tables), "column_types", [], ["data_type", "kind", "position"]),
        longify(profile.missing_value_report(tables), "missing_values", [], ["missing", "percentage", "rank"]),
        longify(
            profile.numeric_summary_stats(spark, tables, stats=stats),
            "numeric_stats",
            [],
            ["count", "mean", "std", "min", "q25", "q50", "q75", "max", "skew", "kurtosis"],
        ),
        longify(profile.class_balance(tables["application_train"]), "target_balance", ["TARGET"], ["rows", "share"]),
        longify(profile.category_value_counts(tables), "category_counts", ["value"], ["count", "rank"]),
        longify(
            profile.boxplot_summary(spark, tables, stats=stats),
            "box_summary",
            [],
            ["q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "low_outliers", "high_outliers"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
