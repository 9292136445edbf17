-- Kept feature columns as numeric or categorical, numbered within their kind in table order.
SELECT column_name, kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY pos) AS INTEGER) AS position FROM kept
