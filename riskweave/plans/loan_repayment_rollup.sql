-- Per-loan repayment summary: fills, delay, capped paid fraction and flags per instalment row,
-- then one row per (applicant, loan).
WITH r AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION,
         COALESCE(DAYS_ENTRY_PAYMENT, DAYS_INSTALMENT + 365) - DAYS_INSTALMENT AS delay,
         CASE WHEN AMT_INSTALMENT = 0 THEN NULL ELSE COALESCE(AMT_PAYMENT, 0.0) / AMT_INSTALMENT END AS f0,
         CASE WHEN AMT_PAYMENT IS NULL THEN 1 ELSE 0 END AS missed
  FROM installments_payments
  WHERE SK_ID_CURR IS NOT NULL AND SK_ID_PREV IS NOT NULL
), f AS (
  SELECT *, CASE WHEN f0 > 5 THEN 5.0 ELSE f0 END AS frac FROM r
)
SELECT SK_ID_CURR, SK_ID_PREV,
       CAST(COUNT(DISTINCT NUM_INSTALMENT_VERSION) AS BIGINT) AS LOAN_NUM_INSTALMENT_VERSION_NUNIQUE,
       MAX(delay) AS LOAN_PAYMENT_DELAY_MAX,
       AVG(delay) AS LOAN_PAYMENT_DELAY_MEAN,
       COALESCE(SUM(delay), 0.0) AS LOAN_PAYMENT_DELAY_SUM,
       AVG(frac) AS LOAN_PAYMENT_FRACTION_MEAN,
       MIN(frac) AS LOAN_PAYMENT_FRACTION_MIN,
       CAST(SUM(CASE WHEN delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS LOAN_IS_LATE_SUM,
       AVG(CASE WHEN delay > 0 THEN 1 ELSE 0 END) AS LOAN_IS_LATE_MEAN,
       CAST(SUM(CASE WHEN delay > 30 THEN 1 ELSE 0 END) AS BIGINT) AS LOAN_IS_SEVERE_LATE_SUM,
       CAST(SUM(CASE WHEN frac < 0.99 THEN 1 ELSE 0 END) AS BIGINT) AS LOAN_IS_UNDERPAID_SUM,
       CAST(SUM(missed) AS BIGINT) AS LOAN_IS_MISSED_PAYMENT_SUM
FROM f
GROUP BY SK_ID_CURR, SK_ID_PREV
