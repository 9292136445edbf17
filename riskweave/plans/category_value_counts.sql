-- Value counts of every text column of the raw tables, null included, most frequent first.
WITH s AS (
  SELECT v.table_name, v.column_name, v.value, CAST(count(*) AS BIGINT) AS count
  FROM raw_values v JOIN raw_columns c USING (table_name, column_name)
  WHERE c.data_type = 'string'
  GROUP BY ALL
)
SELECT table_name, column_name, value, count,
       CAST(row_number() OVER (PARTITION BY table_name, column_name
                               ORDER BY count DESC, value IS NULL, value) AS INTEGER) AS rank
FROM s
