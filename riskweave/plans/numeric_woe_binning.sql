-- Decile weight-of-evidence bins of each kept numeric feature with information value and keep flag.
WITH totals AS (SELECT count(*) FILTER (WHERE TARGET = 1) AS P, count(*) FILTER (WHERE TARGET = 0) AS N FROM ft),
cuts AS (
  SELECT column_name, list_sort(list_distinct(list_value(
           quantile_cont(x, 0.1), quantile_cont(x, 0.2), quantile_cont(x, 0.3), quantile_cont(x, 0.4),
           quantile_cont(x, 0.5), quantile_cont(x, 0.6), quantile_cont(x, 0.7), quantile_cont(x, 0.8),
           quantile_cont(x, 0.9)))) AS c
  FROM num GROUP BY column_name
),
binned AS (
  SELECT n.column_name, n.TARGET,
         CASE WHEN n.x IS NULL THEN 0
              ELSE coalesce(list_position(list_transform(k.c, lambda v: n.x <= v), true), len(k.c) + 1) END AS bin,
         k.c
  FROM num n JOIN cuts k USING (column_name)
),
cells AS (
  SELECT column_name, bin, any_value(c) AS c,
         count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET = 0) AS neg
  FROM binned GROUP BY column_name, bin
),
w AS (
  SELECT cells.*, ln(((pos + 1) / (P + 2)) / ((neg + 1) / (N + 2))) AS woe,
         ((pos + 1) / (P + 2) - (neg + 1) / (N + 2)) * ln(((pos + 1) / (P + 2)) / ((neg + 1) / (N + 2))) AS part
  FROM cells, totals
)
SELECT column_name, CAST(bin AS INTEGER) AS bin,
       CASE WHEN bin >= 2 THEN c[bin - 1] END AS lower,
       CASE WHEN bin >= 1 AND bin <= len(c) THEN c[bin] END AS upper,
       CAST(pos AS BIGINT) AS pos, CAST(neg AS BIGINT) AS neg, woe,
       sum(part) OVER (PARTITION BY column_name) AS iv,
       sum(part) OVER (PARTITION BY column_name) >= 0.02 AS keep
FROM w
