-- Eight card features per applicant: per-card summary rolled up again, cards weighing equally.
WITH r AS (
  SELECT SK_ID_CURR, SK_ID_PREV, SK_DPD_DEF,
         CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN NULL ELSE AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END AS u0,
         CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN NULL
              ELSE COALESCE(AMT_DRAWINGS_ATM_CURRENT, 0.0) / AMT_CREDIT_LIMIT_ACTUAL END AS a0,
         CASE WHEN AMT_DRAWINGS_ATM_CURRENT IS NULL THEN 1 ELSE 0 END AS atm_missing
  FROM credit_card_balance
  WHERE SK_ID_CURR IS NOT NULL AND SK_ID_PREV IS NOT NULL
), f AS (
  SELECT *, CASE WHEN u0 > 1.5 THEN 1.5 ELSE u0 END AS util,
            CASE WHEN a0 > 1.5 THEN 1.5 ELSE a0 END AS atm
  FROM r
), card AS (
  SELECT SK_ID_CURR, SK_ID_PREV, COUNT(*) AS months, MAX(util) AS umax, AVG(util) AS umean,
         MAX(atm) AS amax,
         SUM(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS late,
         SUM(CASE WHEN SK_DPD_DEF > 30 THEN 1 ELSE 0 END) AS severe,
         SUM(atm_missing) AS missing
  FROM f GROUP BY SK_ID_CURR, SK_ID_PREV
)
SELECT SK_ID_CURR,
       CAST(COUNT(SK_ID_PREV) AS BIGINT) AS CLIENT_SK_ID_PREV_COUNT,
       CAST(SUM(months) AS BIGINT) AS CLIENT_CARD_MONTHS_BALANCE_SIZE_SUM,
       MAX(umax) AS CLIENT_CARD_CC_UTILIZATION_MAX_MAX,
       AVG(umean) AS CLIENT_CARD_CC_UTILIZATION_MEAN_MEAN,
       MAX(amax) AS CLIENT_CARD_CC_ATM_DRAWING_RATIO_MAX_MAX,
       CAST(SUM(late) AS BIGINT) AS CLIENT_CARD_CC_IS_LATE_SUM_SUM,
       CAST(SUM(severe) AS BIGINT) AS CLIENT_CARD_CC_IS_SEVERE_LATE_SUM_SUM,
       CAST(SUM(missing) AS BIGINT) AS CLIENT_CARD_AMT_DRAWINGS_ATM_CURRENT_WAS_MISSING_SUM_SUM
FROM card GROUP BY SK_ID_CURR
