-- Every column of the eight raw tables with its type and whether it is numeric or categorical.
SELECT table_name, column_name, data_type,
       CASE WHEN data_type IN ('bigint', 'int', 'double') THEN 'numeric' ELSE 'categorical' END AS kind,
       position
FROM raw_columns
