-- Confusion matrix with class names: 0 Pagou, 1 Default.
WITH s AS (SELECT label AS a, CAST(prediction AS INTEGER) AS p FROM loan_scores
           WHERE label IS NOT NULL AND prediction IS NOT NULL),
classes AS (SELECT a AS c FROM s UNION SELECT p FROM s)
SELECT x.c AS actual, y.c AS predicted,
       CASE x.c WHEN 0 THEN 'Pagou' WHEN 1 THEN 'Default' END AS actual_name,
       CASE y.c WHEN 0 THEN 'Pagou' WHEN 1 THEN 'Default' END AS predicted_name,
       count(s.a) AS count
FROM classes x CROSS JOIN classes y LEFT JOIN s ON s.a = x.c AND s.p = y.c
GROUP BY x.c, y.c
