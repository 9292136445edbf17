-- Every value of the eight raw input tables as text, one row per (table, row, column), nulls kept.
SELECT 'application_train' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED) FROM application_train))
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'application_test' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED) FROM application_test))
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'bureau' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'bureau_balance' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau_balance)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'previous_application' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM previous_application)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'pos_cash_balance' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM pos_cash_balance)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'credit_card_balance' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM credit_card_balance)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'installments_payments' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM installments_payments)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
