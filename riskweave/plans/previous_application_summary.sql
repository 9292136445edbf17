-- The older seven-feature summary of earlier applications per applicant.
SELECT SK_ID_CURR,
       CAST(COUNT(SK_ID_PREV) AS BIGINT) AS PREV_SK_ID_PREV_COUNT,
       AVG(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MEAN,
       MAX(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MAX,
       AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS PREV_IS_APPROVED_MEAN,
       CAST(SUM(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS BIGINT) AS PREV_IS_APPROVED_SUM,
       AVG(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END) AS PREV_IS_REFUSED_MEAN,
       CAST(SUM(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END) AS BIGINT) AS PREV_IS_REFUSED_SUM
FROM previous_application WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
