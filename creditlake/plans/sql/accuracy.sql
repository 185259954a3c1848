-- Rows used, rows predicted right and their share.
SELECT count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy
FROM loan_scores WHERE label IS NOT NULL
