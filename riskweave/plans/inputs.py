"""Loading the credit tables for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.sources.tables import HISTORY_TABLES, load_applications, load_table


def history_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {name: load_table(spark, folder, name, fmt) for name in HISTORY_TABLES}


def raw_tables(spark: SparkSession, folder: str, names, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {name: load_table(spark, folder, name, fmt) for name in names}


def training_spine(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return load_applications(spark, folder, "application_train", fmt)


def scoring_spine(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return load_applications(spark, folder, "application_test", fmt)
