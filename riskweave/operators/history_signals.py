"""Time-aware history signals: balance trends and recency-weighted lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.history_features import KEY, instalment_rows

# Weight of an instalment falls by this factor for every DECAY_DAYS of age.
DECAY_FACTOR = 0.9
DECAY_DAYS = 30


def balance_trend_slope(credit_card_balance: DataFrame) -> DataFrame:
    """Least-squares slope of the applicant's monthly total card balance over the month offset.

    Months are first totalled across cards (map-side combined), so the second
    aggregation sees one point per applicant and month.
    """
    monthly = (
        credit_card_balance.where(F.col(KEY).isNotNull() & F.col("MONTHS_BALANCE").isNotNull())
        .groupBy(KEY, "MONTHS_BALANCE")
        .agg(F.coalesce(F.sum("AMT_BALANCE"), F.lit(0.0)).alias("total"))
    )
    return monthly.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope(F.col("total"), F.col("MONTHS_BALANCE").cast("double")).alias("slope"),
    )


def decayed_late_rate(installments_payments: DataFrame) -> DataFrame:
    """Late-payment rate weighting each instalment by DECAY_FACTOR ** (age in days / DECAY_DAYS)."""
    rows = instalment_rows(installments_payments)
    age = F.greatest(F.lit(0.0), -F.col("DAYS_INSTALMENT").cast("double"))
    w = F.pow(F.lit(DECAY_FACTOR), age / F.lit(DECAY_DAYS))
    weighted = rows.select(KEY, w.alias("w"), F.col("IS_LATE"))
    return (
        weighted.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.try_divide(F.sum(F.col("w") * F.col("IS_LATE")), F.sum("w")).alias("decayed_late_rate"),
        )
    )
