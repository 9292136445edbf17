-- Declared column types of the eight raw input tables, in Spark's type names.
SELECT table_name, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type,
       CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns
WHERE table_name IN ('application_train', 'application_test', 'bureau', 'bureau_balance', 'previous_application', 'pos_cash_balance', 'credit_card_balance', 'installments_payments')
