-- Smoothed weight of evidence of each categorical level; a level seen in one row gets 0.
WITH totals AS (SELECT count(*) FILTER (WHERE TARGET = 1) AS P, count(*) FILTER (WHERE TARGET = 0) AS N FROM ft)
SELECT column_name, level, npos AS pos, nneg AS neg,
       CASE WHEN npos + nneg = 1 THEN 0.0
            ELSE ln(((npos + 1) / (P + 2)) / ((nneg + 1) / (N + 2))) END AS woe
FROM levels, totals
