-- Fifty equal-width bins per numeric column of the raw tables, empty bins included.
WITH num AS (
  SELECT v.table_name, v.column_name, CAST(v.value AS DOUBLE) AS x
  FROM raw_values v JOIN raw_columns c USING (table_name, column_name)
  WHERE c.data_type IN ('bigint', 'int', 'double') AND v.value IS NOT NULL
), r AS (
  SELECT table_name, column_name,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM num GROUP BY table_name, column_name
), w AS (SELECT *, (hi - lo) / 50 AS width FROM r),
b AS (
  SELECT n.table_name, n.column_name,
         CAST(least(floor((n.x - w.lo) / w.width) + 1, 50) AS INTEGER) AS bin, count(*) AS cnt
  FROM num n JOIN w USING (table_name, column_name) GROUP BY ALL
), grid AS (
  SELECT w.*, CAST(g.range AS INTEGER) AS bin FROM w, range(1, 51) g
)
SELECT grid.table_name, grid.column_name, grid.bin,
       grid.lo + (grid.bin - 1) * grid.width AS lower, grid.lo + grid.bin * grid.width AS upper,
       CAST(coalesce(b.cnt, 0) AS BIGINT) AS count
FROM grid LEFT JOIN b USING (table_name, column_name, bin)
