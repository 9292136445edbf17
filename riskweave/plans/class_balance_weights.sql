-- Balanced class weights n / (2 * class rows) over all labelled applicants.
SELECT TARGET, CAST(count(*) AS BIGINT) AS rows, sum(count(*)) OVER () / (2.0 * count(*)) AS weight
FROM application_train GROUP BY TARGET
