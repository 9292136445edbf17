-- Glossary lines with a ':' split at the first one, trimmed; per name the first position and last text.
WITH p AS (
  SELECT line_no,
         regexp_replace(split_part(line, ':', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS name,
         regexp_replace(substr(line, strpos(line, ':') + 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS description
  FROM feature_dictionary WHERE strpos(line, ':') > 0
)
SELECT CAST(row_number() OVER (ORDER BY min(line_no)) AS INTEGER) AS ordinal, name,
       arg_max(description, line_no) AS description
FROM p GROUP BY name
