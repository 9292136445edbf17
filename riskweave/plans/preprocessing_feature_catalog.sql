-- The model's input columns in order: numerics, numeric indicators, one-hot levels, categorical indicators.
WITH parts AS (
  SELECT 1 AS part, pos, '' AS level, 'num__' || column_name AS feature, column_name AS source_column FROM med
  UNION ALL
  SELECT 2, pos, '', 'num__missingindicator_' || column_name, column_name FROM med WHERE null_count > 0
  UNION ALL
  SELECT 3, pos, level, 'cat__' || column_name || '_' || level, column_name FROM levels
  UNION ALL
  SELECT 4, pos, level, 'cat__' || column_name || '_' || level, source FROM indicator_levels
)
SELECT CAST(row_number() OVER (ORDER BY part, pos, level) AS INTEGER) AS ordinal,
       regexp_replace(feature, '[\[\]{},:" ]', '_', 'g') AS feature, source_column
FROM parts
