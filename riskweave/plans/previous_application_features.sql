-- 32 features of earlier applications per applicant.
WITH r AS (
  SELECT SK_ID_CURR, SK_ID_PREV, AMT_APPLICATION, AMT_CREDIT, AMT_DOWN_PAYMENT,
         CASE WHEN AMT_CREDIT = 0 THEN NULL ELSE AMT_APPLICATION / AMT_CREDIT END AS r0,
         CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END AS approved,
         CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END AS refused,
         CASE WHEN NAME_CONTRACT_STATUS = 'Canceled' THEN 1 ELSE 0 END AS canceled,
         CASE WHEN NAME_YIELD_GROUP = 'high' THEN 1 ELSE 0 END AS yield_high,
         DAYS_DECISION, CNT_PAYMENT, NFLAG_INSURED_ON_APPROVAL,
         CASE WHEN SELLERPLACE_AREA = -1 THEN 1 ELSE 0 END AS area_neg,
         CASE WHEN DAYS_FIRST_DRAWING = 365243 OR DAYS_FIRST_DRAWING IS NULL THEN 0 ELSE 1 END AS has_disb,
         CASE WHEN AMT_DOWN_PAYMENT IS NULL THEN 0 ELSE 1 END AS has_down,
         CASE WHEN RATE_INTEREST_PRIMARY IS NULL THEN 0 ELSE 1 END AS has_rate,
         CASE WHEN SELLERPLACE_AREA = -1 THEN NULL ELSE SELLERPLACE_AREA END AS area
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL
), f AS (SELECT *, CASE WHEN r0 > 5 THEN 5.0 ELSE r0 END AS ratio FROM r)
SELECT SK_ID_CURR,
       CAST(COUNT(SK_ID_PREV) AS BIGINT) AS PREV_SK_ID_PREV_COUNT,
       MIN(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MIN,
       MAX(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MAX,
       AVG(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MEAN,
       MIN(AMT_CREDIT) AS PREV_AMT_CREDIT_MIN,
       MAX(AMT_CREDIT) AS PREV_AMT_CREDIT_MAX,
       AVG(AMT_CREDIT) AS PREV_AMT_CREDIT_MEAN,
       MAX(AMT_DOWN_PAYMENT) AS PREV_AMT_DOWN_PAYMENT_MAX,
       AVG(AMT_DOWN_PAYMENT) AS PREV_AMT_DOWN_PAYMENT_MEAN,
       MAX(ratio) AS PREV_APPLICATION_CREDIT_RATIO_MAX,
       AVG(ratio) AS PREV_APPLICATION_CREDIT_RATIO_MEAN,
       CAST(SUM(approved) AS BIGINT) AS PREV_PREV_IS_APPROVED_SUM,
       AVG(approved) AS PREV_PREV_IS_APPROVED_MEAN,
       CAST(SUM(refused) AS BIGINT) AS PREV_PREV_IS_REFUSED_SUM,
       AVG(refused) AS PREV_PREV_IS_REFUSED_MEAN,
       CAST(SUM(canceled) AS BIGINT) AS PREV_PREV_IS_CANCELED_SUM,
       AVG(canceled) AS PREV_PREV_IS_CANCELED_MEAN,
       CAST(SUM(yield_high) AS BIGINT) AS PREV_YIELD_HIGH_SUM,
       AVG(yield_high) AS PREV_YIELD_HIGH_MEAN,
       MIN(DAYS_DECISION) AS PREV_DAYS_DECISION_MIN,
       MAX(DAYS_DECISION) AS PREV_DAYS_DECISION_MAX,
       AVG(DAYS_DECISION) AS PREV_DAYS_DECISION_MEAN,
       MAX(CNT_PAYMENT) AS PREV_CNT_PAYMENT_MAX,
       AVG(CNT_PAYMENT) AS PREV_CNT_PAYMENT_MEAN,
       COALESCE(SUM(NFLAG_INSURED_ON_APPROVAL), 0.0) AS PREV_NFLAG_INSURED_ON_APPROVAL_SUM,
       AVG(NFLAG_INSURED_ON_APPROVAL) AS PREV_NFLAG_INSURED_ON_APPROVAL_MEAN,
       AVG(area_neg) AS PREV_AREA_WAS_NEGATIVE_MEAN,
       AVG(has_disb) AS PREV_HAS_DISBURSEMENT_INFO_MEAN,
       AVG(has_down) AS PREV_HAS_DOWN_PAYMENT_MEAN,
       AVG(has_rate) AS PREV_HAS_INTEREST_RATE_MEAN,
       MAX(area) AS PREV_SELLERPLACE_AREA_MAX,
       MEDIAN(area) AS PREV_SELLERPLACE_AREA_MEDIAN
FROM f GROUP BY SK_ID_CURR
