-- Every labelled applicant's model inputs, one row per (applicant, feature), preprocessing fitted on all rows.
WITH d AS (
  SELECT n.SK_ID_CURR, 'num__' || n.column_name AS feature,
         (coalesce(n.x, m.median) - s.centre) / (CASE WHEN s.q3 - s.q1 = 0 THEN 1.0 ELSE s.q3 - s.q1 END) AS value
  FROM num n JOIN med m USING (column_name) JOIN scaler s USING (column_name)
  UNION ALL
  SELECT n.SK_ID_CURR, 'num__missingindicator_' || n.column_name,
         ((CASE WHEN n.x IS NULL THEN 1.0 ELSE 0.0 END) - s.centre) / (CASE WHEN s.q3 - s.q1 = 0 THEN 1.0 ELSE s.q3 - s.q1 END)
  FROM num n JOIN scaler s ON s.column_name = 'missingindicator_' || n.column_name
  UNION ALL
  SELECT c.SK_ID_CURR, 'cat__' || l.column_name || '_' || l.level, CASE WHEN c.level = l.level THEN 1.0 ELSE 0.0 END
  FROM cat c JOIN levels l ON c.column_name = l.column_name
  UNION ALL
  SELECT c.SK_ID_CURR, 'cat__' || il.column_name || '_' || il.level,
         CASE WHEN (CASE WHEN c.was_null THEN 'True' ELSE 'False' END) = il.level THEN 1.0 ELSE 0.0 END
  FROM cat c JOIN indicator_levels il ON il.source = c.column_name
)
SELECT SK_ID_CURR, regexp_replace(feature, '[\[\]{},:" ]', '_', 'g') AS feature, value FROM d
