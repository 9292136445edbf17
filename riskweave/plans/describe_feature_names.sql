-- A description for every column of the training feature table `ft` from the parsed glossary `gl`:
-- an exact name, else the first contained glossary name (by ordinal) behind a prefix chosen by the column name.
WITH names AS (
  SELECT column_name AS feature
  FROM (SELECT typeof(COLUMNS(*)) FROM ft LIMIT 1) UNPIVOT (t FOR column_name IN (COLUMNS(*)))
), exact AS (
  SELECT n.feature, g.name, g.description FROM names n JOIN gl g ON g.name = n.feature
), contained AS (
  SELECT n.feature, arg_min(g.name, g.ordinal) AS name, arg_min(g.description, g.ordinal) AS description
  FROM names n JOIN gl g ON contains(n.feature, g.name) GROUP BY n.feature
)
SELECT n.feature,
       CASE WHEN e.name IS NOT NULL THEN e.description
            WHEN c.name IS NOT NULL THEN
              CASE WHEN contains(n.feature, '_MAX') THEN 'Maximum recorded value of: '
                   WHEN contains(n.feature, '_MEAN') OR contains(n.feature, '_AVG') THEN 'Average recorded value of: '
                   WHEN contains(n.feature, '_SUM') THEN 'Total sum of: '
                   WHEN contains(n.feature, '_MIN') THEN 'Minimum recorded value of: '
                   WHEN contains(n.feature, 'WAS_MISSING') THEN 'Flag indicating if data was originally missing for: '
                   ELSE 'Derived from: ' END || c.description
            ELSE 'No description available for this engineered feature.' END AS description,
       coalesce(e.name, c.name) AS matched_name
FROM names n LEFT JOIN exact e USING (feature) LEFT JOIN contained c USING (feature)
