-- Rows and share of each default label value among labelled applicants.
SELECT TARGET, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM application_train GROUP BY TARGET
