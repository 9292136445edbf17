"""Typed readers for the eight credit tables.

Every table is read by column name and cast to a declared type, so files that
order their columns differently, or carry extra columns, still load the same
way. Parquet is the default format; headed CSV files are read as text first,
with empty and `NA` fields taken as missing, and then cast by name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.columns import null_sentinel

# Day offset that the application files use for "not employed".
EMPLOYMENT_DAYS_PLACEHOLDER = 365243
# Day offset that earlier applications use for "never happened".
NEVER_DAYS_PLACEHOLDER = 365243
# Columns of earlier applications that carry the "never" placeholder.
PREVIOUS_APPLICATION_DAY_COLUMNS = (
    "DAYS_FIRST_DRAWING",
    "DAYS_FIRST_DUE",
    "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE",
    "DAYS_TERMINATION",
)

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Declared types of the application file columns; any other column passes through as read.
_APPLICATION_DOUBLES = (
    "CNT_CHILDREN AMT_INCOME_TOTAL AMT_CREDIT AMT_ANNUITY AMT_GOODS_PRICE "
    "REGION_POPULATION_RELATIVE DAYS_BIRTH DAYS_EMPLOYED DAYS_REGISTRATION DAYS_ID_PUBLISH "
    "OWN_CAR_AGE CNT_FAM_MEMBERS EXT_SOURCE_1 EXT_SOURCE_2 EXT_SOURCE_3 "
    "APARTMENTS_AVG APARTMENTS_MODE APARTMENTS_MEDI LIVINGAREA_AVG LIVINGAREA_MODE "
    "LIVINGAREA_MEDI FLOORSMAX_AVG FLOORSMAX_MODE FLOORSMAX_MEDI TOTALAREA_MODE "
    "OBS_30_CNT_SOCIAL_CIRCLE DEF_30_CNT_SOCIAL_CIRCLE OBS_60_CNT_SOCIAL_CIRCLE "
    "DEF_60_CNT_SOCIAL_CIRCLE DAYS_LAST_PHONE_CHANGE AMT_REQ_CREDIT_BUREAU_HOUR "
    "AMT_REQ_CREDIT_BUREAU_DAY AMT_REQ_CREDIT_BUREAU_WEEK AMT_REQ_CREDIT_BUREAU_MON "
    "AMT_REQ_CREDIT_BUREAU_QRT AMT_REQ_CREDIT_BUREAU_YEAR"
).split()
_APPLICATION_INTS = (
    "TARGET FLAG_MOBIL FLAG_EMP_PHONE FLAG_WORK_PHONE FLAG_CONT_MOBILE FLAG_PHONE FLAG_EMAIL "
    "REGION_RATING_CLIENT REGION_RATING_CLIENT_W_CITY HOUR_APPR_PROCESS_START "
    "REG_REGION_NOT_LIVE_REGION REG_REGION_NOT_WORK_REGION LIVE_REGION_NOT_WORK_REGION "
    "REG_CITY_NOT_LIVE_CITY REG_CITY_NOT_WORK_CITY LIVE_CITY_NOT_WORK_CITY"
).split() + [f"FLAG_DOCUMENT_{i}" for i in range(2, 22)]
_APPLICATION_STRINGS = (
    "NAME_CONTRACT_TYPE CODE_GENDER FLAG_OWN_CAR FLAG_OWN_REALTY NAME_TYPE_SUITE "
    "NAME_INCOME_TYPE NAME_EDUCATION_TYPE NAME_FAMILY_STATUS NAME_HOUSING_TYPE OCCUPATION_TYPE "
    "WEEKDAY_APPR_PROCESS_START ORGANIZATION_TYPE FONDKAPREMONT_MODE HOUSETYPE_MODE "
    "WALLSMATERIAL_MODE EMERGENCYSTATE_MODE"
).split()

APPLICATION_TYPES: dict[str, str] = {
    "SK_ID_CURR": "bigint",
    **{c: "double" for c in _APPLICATION_DOUBLES},
    **{c: "int" for c in _APPLICATION_INTS},
    **{c: "string" for c in _APPLICATION_STRINGS},
}


def _ddl(spec: str) -> list[tuple[str, str]]:
    return [tuple(part.split()) for part in spec.split(",")]


# Declared schemas of the history tables and the glossary, in file order.
HISTORY_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "bureau": _ddl(
        "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT bigint, CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE double, "
        "DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG bigint, "
        "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, "
        "AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE bigint, "
        "AMT_ANNUITY double"
    ),
    "bureau_balance": _ddl("SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string"),
    "previous_application": _ddl(
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, "
        "AMT_GOODS_PRICE double, RATE_DOWN_PAYMENT double, RATE_INTEREST_PRIMARY double, "
        "RATE_INTEREST_PRIVILEGED double, NAME_CONTRACT_STATUS string, DAYS_DECISION bigint, "
        "NAME_YIELD_GROUP string, SELLERPLACE_AREA bigint, CNT_PAYMENT double, "
        "DAYS_FIRST_DRAWING double, DAYS_FIRST_DUE double, DAYS_LAST_DUE_1ST_VERSION double, "
        "DAYS_LAST_DUE double, DAYS_TERMINATION double, NFLAG_INSURED_ON_APPROVAL double"
    ),
    "pos_cash_balance": _ddl(
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD bigint, "
        "SK_DPD_DEF bigint"
    ),
    "credit_card_balance": _ddl(
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_ATM_CURRENT double, "
        "AMT_DRAWINGS_CURRENT double, AMT_DRAWINGS_OTHER_CURRENT double, "
        "AMT_DRAWINGS_POS_CURRENT double, AMT_INST_MIN_REGULARITY double, "
        "AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double, "
        "CNT_DRAWINGS_ATM_CURRENT double, CNT_DRAWINGS_CURRENT double, "
        "CNT_DRAWINGS_OTHER_CURRENT double, CNT_DRAWINGS_POS_CURRENT double, "
        "NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint"
    ),
    "installments_payments": _ddl(
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, "
        "NUM_INSTALMENT_NUMBER bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
        "AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
    "feature_dictionary": _ddl("line_no bigint, line string"),
}

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)
# The eight raw input files, in the order the profile reports them.
RAW_TABLES = APPLICATION_TABLES + HISTORY_TABLES

# Field texts read as missing in CSV files.
CSV_NULL_TOKENS = ("", "NA")


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def _cast_by_name(df: DataFrame, types: dict[str, str], keep_all: bool) -> DataFrame:
    cols: list[Column] = []
    for c in df.columns:
        if c in types:
            cols.append(F.col(c).cast(types[c]).alias(c))
        elif keep_all:
            cols.append(F.col(c))
    return df.select(*cols)


def _normalise_nulls(df: DataFrame) -> DataFrame:
    """Turn CSV null tokens into NULL in every text column."""
    return df.select(
        *[
            F.when(F.col(f"`{c}`").isin(*CSV_NULL_TOKENS), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one file as stored: Parquet as typed, CSV as headed text with nulls normalised."""
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return _normalise_nulls(df)
    return spark.read.format(fmt).load(path)


def declared_types(name: str) -> dict[str, str]:
    if name in APPLICATION_TABLES:
        return APPLICATION_TYPES
    return dict(HISTORY_SCHEMAS[name])


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one credit table by name with its declared column types.

    History tables keep exactly their declared columns; application files keep
    every column they hold, casting the declared ones.
    """
    df = read_raw(spark, table_path(folder, name, fmt), fmt)
    types = declared_types(name)
    if name in APPLICATION_TABLES:
        return _cast_by_name(df, types, keep_all=True)
    missing = [c for c, _ in HISTORY_SCHEMAS[name] if c not in df.columns]
    present = [(c, t) for c, t in HISTORY_SCHEMAS[name] if c not in missing]
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in present])


def clean_applications(df: DataFrame) -> DataFrame:
    """Null the "not employed" placeholder in DAYS_EMPLOYED, leaving every other value as is."""
    if "DAYS_EMPLOYED" not in df.columns:
        return df
    return df.withColumn(
        "DAYS_EMPLOYED", null_sentinel(F.col("DAYS_EMPLOYED"), EMPLOYMENT_DAYS_PLACEHOLDER)
    )


def load_applications(
    spark: SparkSession, folder: str, name: str = "application_train", fmt: str = "parquet"
) -> DataFrame:
    """Read an application file with declared types and the employment placeholder nulled."""
    return clean_applications(read_table(spark, folder, name, fmt))


def load_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read any of the eight raw tables as loaded for modelling and profiling."""
    if name in APPLICATION_TABLES:
        return load_applications(spark, folder, name, fmt)
    return read_table(spark, folder, name, fmt)


def clean_previous_application_days(df: DataFrame) -> DataFrame:
    """Null the "never" placeholder in the disbursement and due-date columns that exist."""
    return df.select(
        *[
            null_sentinel(F.col(c), NEVER_DAYS_PLACEHOLDER).alias(c)
            if c in PREVIOUS_APPLICATION_DAY_COLUMNS
            else F.col(c)
            for c in df.columns
        ]
    )


def client_ids(df: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct applicant ids in ascending order, for lookups."""
    return df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key)


def read_glossary_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a glossary text file as (line_no, line) in file order.

    Line numbers increase with the file order (partition by partition), which
    is all the glossary parsing needs: first and last appearances.
    """
    return spark.read.text(path).select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value").alias("line")
    )


def select_applicants(df: DataFrame, ids: DataFrame, key: str = KEY) -> DataFrame:
    """The rows of the given applicant ids (an id table); unknown ids give nothing."""
    return df.join(ids.select(key).distinct(), key, "left_semi")
