-- Fifty equal-width bins of raw payment delay (entry day minus due day) with each bin's share.
WITH d AS (
  SELECT DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS x FROM installments_payments
  WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL
), r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n
  FROM d
), w AS (SELECT *, (hi - lo) / 50 AS width FROM r),
b AS (
  SELECT CAST(least(floor((d.x - w.lo) / w.width) + 1, 50) AS INTEGER) AS bin, count(*) AS cnt
  FROM d, w GROUP BY ALL
)
SELECT CAST(g.range AS INTEGER) AS bin, w.lo + (g.range - 1) * w.width AS lower, w.lo + g.range * w.width AS upper,
       CAST(coalesce(b.cnt, 0) AS BIGINT) AS count, coalesce(b.cnt, 0) / w.n AS share
FROM w, range(1, 51) g LEFT JOIN b ON b.bin = g.range
