-- Quartiles, whiskers within 1.5 IQR of the box, and outlier counts per numeric column of the raw tables.
WITH num AS (
  SELECT v.table_name, v.column_name, CAST(v.value AS DOUBLE) AS x
  FROM raw_values v JOIN raw_columns c USING (table_name, column_name)
  WHERE c.data_type IN ('bigint', 'int', 'double') AND v.value IS NOT NULL
), q AS (
  SELECT table_name, column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM num GROUP BY table_name, column_name
), f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.table_name, f.column_name, f.q1, f.median, f.q3, f.iqr,
       min(n.x) FILTER (WHERE n.x >= f.lf) AS lower_whisker,
       max(n.x) FILTER (WHERE n.x <= f.hf) AS upper_whisker,
       CAST(count(*) FILTER (WHERE n.x < f.lf) AS BIGINT) AS low_outliers,
       CAST(count(*) FILTER (WHERE n.x > f.hf) AS BIGINT) AS high_outliers
FROM f JOIN num n USING (table_name, column_name)
GROUP BY f.table_name, f.column_name, f.q1, f.median, f.q3, f.iqr
