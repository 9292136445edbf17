-- 34 bureau features per applicant over bureau rows enriched with their monthly summaries.
WITH bb AS (
  SELECT SK_ID_BUREAU,
         MIN(MONTHS_BALANCE) AS mb_min, MAX(MONTHS_BALANCE) AS mb_max, COUNT(*) AS mb_size,
         SUM(CASE WHEN STATUS = 'C' THEN 1 ELSE 0 END) AS closed_sum,
         AVG(CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END) AS unknown_mean,
         SUM(CASE WHEN STATUS IN ('2', '3', '4', '5') THEN 1 ELSE 0 END) AS severe_sum,
         MAX(CASE WHEN STATUS IN ('2', '3', '4', '5') THEN 1 ELSE 0 END) AS severe_max,
         MAX(CASE WHEN STATUS IN ('C', 'X') THEN 0 ELSE TRY_CAST(STATUS AS INTEGER) END) AS num_max,
         AVG(CASE WHEN STATUS IN ('C', 'X') THEN 0 ELSE TRY_CAST(STATUS AS INTEGER) END) AS num_mean
  FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU
), e AS (
  SELECT b.*, bb.* EXCLUDE (SK_ID_BUREAU),
         CASE WHEN b.DAYS_CREDIT_ENDDATE > 10000 THEN NULL ELSE b.DAYS_CREDIT_ENDDATE END AS enddate,
         CASE WHEN b.DAYS_CREDIT_ENDDATE > 10000 THEN 1 ELSE 0 END AS open_ended,
         CASE WHEN b.DAYS_CREDIT > -180 THEN 1 ELSE 0 END AS recent,
         CASE WHEN b.AMT_CREDIT_MAX_OVERDUE > 0 THEN 1 ELSE 0 END AS overdue
  FROM bureau b LEFT JOIN bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU
  WHERE b.SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
       CAST(COUNT(SK_ID_BUREAU) AS BIGINT) AS BUREAU_SK_ID_BUREAU_COUNT,
       AVG(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
       MIN(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MIN,
       MAX(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MAX,
       COALESCE(SUM(AMT_CREDIT_SUM), 0.0) AS BUREAU_AMT_CREDIT_SUM_SUM,
       AVG(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MEAN,
       COALESCE(SUM(AMT_CREDIT_SUM_DEBT), 0.0) AS BUREAU_AMT_CREDIT_SUM_DEBT_SUM,
       AVG(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_MEAN,
       AVG(enddate) AS BUREAU_DAYS_CREDIT_ENDDATE_MEAN,
       MAX(enddate) AS BUREAU_DAYS_CREDIT_ENDDATE_MAX,
       CAST(SUM(open_ended) AS BIGINT) AS BUREAU_IS_OPEN_ENDED_CREDIT_SUM,
       CAST(MAX(open_ended) AS INTEGER) AS BUREAU_IS_OPEN_ENDED_CREDIT_MAX,
       CAST(SUM(recent) AS BIGINT) AS BUREAU_RECENT_LOAN_FLAG_SUM,
       CAST(MAX(overdue) AS INTEGER) AS BUREAU_HAS_BEEN_OVERDUE_MAX,
       AVG(mb_min) AS BUREAU_BUREAU_BAL_MONTHS_BALANCE_MIN_MEAN,
       CAST(COALESCE(SUM(mb_min), 0) AS BIGINT) AS BUREAU_BUREAU_BAL_MONTHS_BALANCE_MIN_SUM,
       AVG(mb_max) AS BUREAU_BUREAU_BAL_MONTHS_BALANCE_MAX_MEAN,
       CAST(COALESCE(SUM(mb_max), 0) AS BIGINT) AS BUREAU_BUREAU_BAL_MONTHS_BALANCE_MAX_SUM,
       AVG(mb_size) AS BUREAU_BUREAU_BAL_MONTHS_BALANCE_SIZE_MEAN,
       CAST(COALESCE(SUM(mb_size), 0) AS BIGINT) AS BUREAU_BUREAU_BAL_MONTHS_BALANCE_SIZE_SUM,
       AVG(closed_sum) AS BUREAU_BUREAU_BAL_STATUS_CLOSED_SUM_MEAN,
       CAST(COALESCE(SUM(closed_sum), 0) AS BIGINT) AS BUREAU_BUREAU_BAL_STATUS_CLOSED_SUM_SUM,
       AVG(unknown_mean) AS BUREAU_BUREAU_BAL_STATUS_UNKNOWN_MEAN_MEAN,
       COALESCE(SUM(unknown_mean), 0.0) AS BUREAU_BUREAU_BAL_STATUS_UNKNOWN_MEAN_SUM,
       AVG(severe_sum) AS BUREAU_BUREAU_BAL_STATUS_SEVERE_DPD_SUM_MEAN,
       CAST(COALESCE(SUM(severe_sum), 0) AS BIGINT) AS BUREAU_BUREAU_BAL_STATUS_SEVERE_DPD_SUM_SUM,
       AVG(severe_max) AS BUREAU_BUREAU_BAL_STATUS_SEVERE_DPD_MAX_MEAN,
       CAST(COALESCE(SUM(severe_max), 0) AS BIGINT) AS BUREAU_BUREAU_BAL_STATUS_SEVERE_DPD_MAX_SUM,
       AVG(num_max) AS BUREAU_BUREAU_BAL_STATUS_NUMERIC_MAX_MEAN,
       CAST(COALESCE(SUM(num_max), 0) AS BIGINT) AS BUREAU_BUREAU_BAL_STATUS_NUMERIC_MAX_SUM,
       AVG(num_mean) AS BUREAU_BUREAU_BAL_STATUS_NUMERIC_MEAN_MEAN,
       COALESCE(SUM(num_mean), 0.0) AS BUREAU_BUREAU_BAL_STATUS_NUMERIC_MEAN_SUM,
       CASE WHEN COALESCE(SUM(AMT_CREDIT_SUM), 0.0) = 0 THEN NULL
            ELSE COALESCE(SUM(AMT_CREDIT_SUM_DEBT), 0.0) / SUM(AMT_CREDIT_SUM) END AS BUREAU_DEBT_CREDIT_RATIO,
       CASE WHEN COALESCE(SUM(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM END), 0.0) = 0 THEN NULL
            ELSE COALESCE(SUM(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_DEBT END), 0.0)
                 / SUM(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM END) END AS BUREAU_ACTIVE_DEBT_RATIO
FROM e GROUP BY SK_ID_CURR
