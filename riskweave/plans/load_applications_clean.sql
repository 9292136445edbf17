-- The labelled application file with DAYS_EMPLOYED = 365243 nulled.
SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED)
FROM application_train
