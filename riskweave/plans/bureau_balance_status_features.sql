-- Nine monthly-status features per bureau credit.
SELECT SK_ID_BUREAU,
       MIN(MONTHS_BALANCE) AS BUREAU_BAL_MONTHS_BALANCE_MIN,
       MAX(MONTHS_BALANCE) AS BUREAU_BAL_MONTHS_BALANCE_MAX,
       CAST(COUNT(*) AS BIGINT) AS BUREAU_BAL_MONTHS_BALANCE_SIZE,
       CAST(SUM(CASE WHEN STATUS = 'C' THEN 1 ELSE 0 END) AS BIGINT) AS BUREAU_BAL_STATUS_CLOSED_SUM,
       AVG(CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END) AS BUREAU_BAL_STATUS_UNKNOWN_MEAN,
       CAST(SUM(CASE WHEN STATUS IN ('2', '3', '4', '5') THEN 1 ELSE 0 END) AS BIGINT) AS BUREAU_BAL_STATUS_SEVERE_DPD_SUM,
       CAST(MAX(CASE WHEN STATUS IN ('2', '3', '4', '5') THEN 1 ELSE 0 END) AS INTEGER) AS BUREAU_BAL_STATUS_SEVERE_DPD_MAX,
       MAX(CASE WHEN STATUS IN ('C', 'X') THEN 0 ELSE TRY_CAST(STATUS AS INTEGER) END) AS BUREAU_BAL_STATUS_NUMERIC_MAX,
       AVG(CASE WHEN STATUS IN ('C', 'X') THEN 0 ELSE TRY_CAST(STATUS AS INTEGER) END) AS BUREAU_BAL_STATUS_NUMERIC_MEAN
FROM bureau_balance
WHERE SK_ID_BUREAU IS NOT NULL
GROUP BY SK_ID_BUREAU
