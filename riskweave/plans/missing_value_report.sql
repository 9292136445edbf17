-- Columns with nulls per raw table: count, half-even rounded percentage and rank, most missing first.
WITH m AS (
  SELECT table_name, column_name,
         CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS missing,
         round_even(100.0 * count(*) FILTER (WHERE value IS NULL) / count(*), 2) AS percentage
  FROM raw_values GROUP BY table_name, column_name
)
SELECT table_name, column_name, missing, percentage,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY missing DESC, column_name) AS INTEGER) AS rank
FROM m WHERE missing > 0
