-- Gaussian kernel density of raw payment delay on 200 points from min - 3h to max + 3h, h = s * n^(-1/5).
WITH d AS (
  SELECT DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS x FROM installments_payments
  WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL
), s AS (
  SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS mn, max(x) AS mx FROM d
), g AS (
  SELECT CAST(p.range AS INTEGER) AS point,
         (s.mn - 3 * s.h) + (p.range - 1) * ((s.mx + 3 * s.h) - (s.mn - 3 * s.h)) / 199 AS x, s.n, s.h
  FROM s, range(1, 201) p
)
SELECT g.point, g.x, sum(exp(-pow((g.x - d.x) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, d GROUP BY g.point, g.x, g.n, g.h
