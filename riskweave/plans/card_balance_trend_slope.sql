-- Least-squares slope of each applicant's monthly total card balance over the month offset.
WITH m AS (
  SELECT SK_ID_CURR, MONTHS_BALANCE, coalesce(sum(AMT_BALANCE), 0.0) AS total
  FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL AND MONTHS_BALANCE IS NOT NULL
  GROUP BY SK_ID_CURR, MONTHS_BALANCE
)
SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS months,
       CASE WHEN count(*) < 2 THEN NULL ELSE regr_slope(total, CAST(MONTHS_BALANCE AS DOUBLE)) END AS slope
FROM m GROUP BY SK_ID_CURR
