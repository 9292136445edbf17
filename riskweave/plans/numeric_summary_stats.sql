-- Moments, extremes and interpolated quartiles of every numeric column of the raw tables.
WITH num AS (
  SELECT v.table_name, v.column_name, CAST(v.value AS DOUBLE) AS x
  FROM raw_values v JOIN raw_columns c USING (table_name, column_name)
  WHERE c.data_type IN ('bigint', 'int', 'double')
), s AS (
  SELECT table_name, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn,
         quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
         max(x) AS mx, skewness(x) AS sk, kurtosis(x) AS ku
  FROM num GROUP BY table_name, column_name
)
SELECT table_name, column_name, CAST(n AS BIGINT) AS count, mean,
       CASE WHEN n < 2 THEN NULL ELSE std END AS std, mn AS min, q25, q50, q75, mx AS max,
       CASE WHEN n < 3 THEN NULL WHEN mn = mx THEN 0.0 ELSE sk END AS skew,
       CASE WHEN n < 4 THEN NULL WHEN mn = mx THEN 0.0 ELSE ku END AS kurtosis
FROM s
