-- One-hot levels of each kept categorical feature ('missing' for nulls) and of its missing indicator.
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) AS INTEGER) AS level_position, rows
FROM (SELECT column_name, level, rows FROM levels UNION ALL SELECT column_name, level, rows FROM indicator_levels)
