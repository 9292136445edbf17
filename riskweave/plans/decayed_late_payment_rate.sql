-- Late-payment rate per applicant, each instalment weighted by 0.9 ** (age in days / 30).
WITH r AS (
  SELECT SK_ID_CURR,
         pow(0.9, greatest(0.0, -CAST(DAYS_INSTALMENT AS DOUBLE)) / 30) AS w,
         CASE WHEN coalesce(DAYS_ENTRY_PAYMENT, DAYS_INSTALMENT + 365) - DAYS_INSTALMENT > 0 THEN 1 ELSE 0 END AS late
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN sum(w) = 0 THEN NULL ELSE sum(w * late) / sum(w) END AS decayed_late_rate
FROM r GROUP BY SK_ID_CURR
