-- Nine repayment features per applicant: the per-loan summary rolled up again, loans weighing equally.
WITH r AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION,
         COALESCE(DAYS_ENTRY_PAYMENT, DAYS_INSTALMENT + 365) - DAYS_INSTALMENT AS delay,
         CASE WHEN AMT_INSTALMENT = 0 THEN NULL ELSE COALESCE(AMT_PAYMENT, 0.0) / AMT_INSTALMENT END AS f0,
         CASE WHEN AMT_PAYMENT IS NULL THEN 1 ELSE 0 END AS missed
  FROM installments_payments
  WHERE SK_ID_CURR IS NOT NULL AND SK_ID_PREV IS NOT NULL
), f AS (
  SELECT *, CASE WHEN f0 > 5 THEN 5.0 ELSE f0 END AS frac FROM r
), loan AS (
  SELECT SK_ID_CURR, SK_ID_PREV,
         COUNT(DISTINCT NUM_INSTALMENT_VERSION) AS nver,
         MAX(delay) AS dmax, AVG(delay) AS dmean, MIN(frac) AS fmin,
         SUM(CASE WHEN delay > 0 THEN 1 ELSE 0 END) AS late,
         SUM(CASE WHEN delay > 30 THEN 1 ELSE 0 END) AS severe,
         SUM(CASE WHEN frac < 0.99 THEN 1 ELSE 0 END) AS under,
         SUM(missed) AS missed
  FROM f GROUP BY SK_ID_CURR, SK_ID_PREV
)
SELECT SK_ID_CURR,
       CAST(COUNT(SK_ID_PREV) AS BIGINT) AS CLIENT_INST_SK_ID_PREV_COUNT,
       CAST(SUM(nver) AS BIGINT) AS CLIENT_INST_LOAN_NUM_INSTALMENT_VERSION_NUNIQUE_SUM,
       MAX(dmax) AS CLIENT_INST_LOAN_PAYMENT_DELAY_MAX_MAX,
       AVG(dmean) AS CLIENT_INST_LOAN_PAYMENT_DELAY_MEAN_MEAN,
       MIN(fmin) AS CLIENT_INST_LOAN_PAYMENT_FRACTION_MIN_MIN,
       CAST(SUM(late) AS BIGINT) AS CLIENT_INST_LOAN_IS_LATE_SUM_SUM,
       CAST(SUM(severe) AS BIGINT) AS CLIENT_INST_LOAN_IS_SEVERE_LATE_SUM_SUM,
       CAST(SUM(under) AS BIGINT) AS CLIENT_INST_LOAN_IS_UNDERPAID_SUM_SUM,
       CAST(SUM(missed) AS BIGINT) AS CLIENT_INST_LOAN_IS_MISSED_PAYMENT_SUM_SUM
FROM loan GROUP BY SK_ID_CURR
