-- History rows dated after the application (positive offset) and null offsets, per table and column.
SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE DAYS_CREDIT > 0) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE DAYS_CREDIT IS NULL) AS BIGINT) AS null_rows FROM bureau
UNION ALL
SELECT 'bureau_balance', 'MONTHS_BALANCE', count(*), count(*) FILTER (WHERE MONTHS_BALANCE > 0),
       count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) FROM bureau_balance
UNION ALL
SELECT 'previous_application', 'DAYS_DECISION', count(*), count(*) FILTER (WHERE DAYS_DECISION > 0),
       count(*) FILTER (WHERE DAYS_DECISION IS NULL) FROM previous_application
UNION ALL
SELECT 'pos_cash_balance', 'MONTHS_BALANCE', count(*), count(*) FILTER (WHERE MONTHS_BALANCE > 0),
       count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance', 'MONTHS_BALANCE', count(*), count(*) FILTER (WHERE MONTHS_BALANCE > 0),
       count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) FROM credit_card_balance
UNION ALL
SELECT 'installments_payments', 'DAYS_INSTALMENT', count(*), count(*) FILTER (WHERE DAYS_INSTALMENT > 0),
       count(*) FILTER (WHERE DAYS_INSTALMENT IS NULL) FROM installments_payments
UNION ALL
SELECT 'installments_payments', 'DAYS_ENTRY_PAYMENT', count(*), count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > 0),
       count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NULL) FROM installments_payments
