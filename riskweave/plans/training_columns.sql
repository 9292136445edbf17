-- Shared views of the training feature table `ft` for the preprocessing statements:
-- every feature value as text, each column's type and position, the drop list and the kept columns.
vals AS (
  FROM (SELECT SK_ID_CURR, TARGET, COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET))::VARCHAR FROM ft)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET))))
),
types AS (
  SELECT column_name, type_name, CAST(row_number() OVER () AS INTEGER) AS pos
  FROM (SELECT typeof(COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET))) FROM ft LIMIT 1)
  UNPIVOT (type_name FOR column_name IN (COLUMNS(*)))
),
drops AS (
  SELECT column_name,
         CASE WHEN ends_with(column_name, '_AVG') OR ends_with(column_name, '_MODE') THEN 'suffix' ELSE 'constant' END AS reason
  FROM vals GROUP BY column_name
  HAVING ends_with(column_name, '_AVG') OR ends_with(column_name, '_MODE') OR count(DISTINCT value) <= 1
),
kept AS (
  SELECT t.column_name, t.pos,
         CASE WHEN t.type_name IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN 'numeric' ELSE 'categorical' END AS kind
  FROM types t WHERE t.column_name NOT IN (SELECT column_name FROM drops)
),
num AS (
  SELECT v.SK_ID_CURR, v.TARGET, v.column_name, CAST(v.value AS DOUBLE) AS x, k.pos
  FROM vals v JOIN kept k USING (column_name) WHERE k.kind = 'numeric'
),
med AS (
  SELECT column_name, min(pos) AS pos, quantile_cont(x, 0.5) AS median,
         CAST(count(*) FILTER (WHERE x IS NULL) AS BIGINT) AS null_count
  FROM num GROUP BY column_name
),
cat AS (
  SELECT v.SK_ID_CURR, v.TARGET, v.column_name, coalesce(v.value, 'missing') AS level, v.value IS NULL AS was_null, k.pos
  FROM vals v JOIN kept k USING (column_name) WHERE k.kind = 'categorical'
),
imputed AS (
  SELECT n.SK_ID_CURR, n.column_name, coalesce(n.x, m.median) AS x, n.pos, 0 AS part
  FROM num n JOIN med m USING (column_name)
  UNION ALL
  SELECT n.SK_ID_CURR, 'missingindicator_' || n.column_name, CASE WHEN n.x IS NULL THEN 1.0 ELSE 0.0 END, n.pos, 1
  FROM num n JOIN med m USING (column_name) WHERE m.null_count > 0
),
scaler AS (
  SELECT column_name, min(pos) AS pos, min(part) AS part,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS centre, quantile_cont(x, 0.75) AS q3
  FROM imputed GROUP BY column_name
),
levels AS (
  SELECT column_name, level, min(pos) AS pos, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS npos,
         CAST(count(*) FILTER (WHERE TARGET = 0) AS BIGINT) AS nneg
  FROM cat GROUP BY column_name, level
),
indicator_levels AS (
  SELECT 'missingindicator_' || column_name AS column_name, column_name AS source,
         CASE WHEN was_null THEN 'True' ELSE 'False' END AS level, min(pos) AS pos, CAST(count(*) AS BIGINT) AS rows
  FROM cat WHERE column_name IN (SELECT column_name FROM cat WHERE was_null)
  GROUP BY ALL
)
