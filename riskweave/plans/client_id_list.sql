-- Distinct applicant ids of the labelled file, ascending.
SELECT DISTINCT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL ORDER BY SK_ID_CURR
