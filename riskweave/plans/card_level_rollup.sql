-- Per-card utilisation and lateness summary.
WITH r AS (
  SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, SK_DPD_DEF,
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
)
SELECT SK_ID_CURR, SK_ID_PREV,
       CAST(COUNT(*) AS BIGINT) AS CARD_MONTHS_BALANCE_SIZE,
       MAX(util) AS CARD_CC_UTILIZATION_MAX,
       AVG(util) AS CARD_CC_UTILIZATION_MEAN,
       MAX(atm) AS CARD_CC_ATM_DRAWING_RATIO_MAX,
       CAST(SUM(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS BIGINT) AS CARD_CC_IS_LATE_SUM,
       CAST(SUM(CASE WHEN SK_DPD_DEF > 30 THEN 1 ELSE 0 END) AS BIGINT) AS CARD_CC_IS_SEVERE_LATE_SUM,
       CAST(SUM(atm_missing) AS BIGINT) AS CARD_AMT_DRAWINGS_ATM_CURRENT_WAS_MISSING_SUM
FROM f GROUP BY SK_ID_CURR, SK_ID_PREV
