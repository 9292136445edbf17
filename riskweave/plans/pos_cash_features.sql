-- Thirteen POS and cash loan features per applicant, over all of its monthly snapshots.
SELECT SK_ID_CURR,
       MAX(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MAX,
       MIN(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MIN,
       CAST(COUNT(*) AS BIGINT) AS POS_MONTHS_BALANCE_SIZE,
       MAX(SK_DPD_DEF) AS POS_SK_DPD_DEF_MAX,
       AVG(SK_DPD_DEF) AS POS_SK_DPD_DEF_MEAN,
       CAST(SUM(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS BIGINT) AS POS_POS_IS_LATE_SUM,
       AVG(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS POS_POS_IS_LATE_MEAN,
       CAST(SUM(CASE WHEN SK_DPD_DEF > 30 THEN 1 ELSE 0 END) AS BIGINT) AS POS_POS_IS_SEVERE_LATE_SUM,
       AVG(CNT_INSTALMENT) AS POS_CNT_INSTALMENT_MEAN,
       MAX(CNT_INSTALMENT) AS POS_CNT_INSTALMENT_MAX,
       AVG(CNT_INSTALMENT_FUTURE) AS POS_CNT_INSTALMENT_FUTURE_MEAN,
       CAST(SUM(CASE WHEN NAME_CONTRACT_STATUS = 'Completed' THEN 1 ELSE 0 END) AS BIGINT) AS POS_POS_IS_COMPLETED_SUM,
       CAST(SUM(CASE WHEN NAME_CONTRACT_STATUS = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS POS_POS_IS_ACTIVE_SUM
FROM pos_cash_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
