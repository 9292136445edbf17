-- Median fill value and null count of each kept numeric feature.
SELECT column_name, median, null_count, null_count > 0 AS has_indicator FROM med
