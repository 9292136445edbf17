-- Quartiles of each imputed numeric feature and missing indicator; spread 1 when the IQR is 0.
SELECT column_name, q1, centre, q3, CASE WHEN q3 - q1 = 0 THEN 1.0 ELSE q3 - q1 END AS scale FROM scaler
