-- Precision, recall, F1 and support per class; a zero denominator gives 0.
WITH s AS (SELECT label AS a, CAST(prediction AS INTEGER) AS p FROM loan_scores
           WHERE label IS NOT NULL AND prediction IS NOT NULL),
classes AS (SELECT a AS c FROM s UNION SELECT p FROM s),
t AS (
  SELECT c,
         (SELECT count(*) FROM s WHERE a = c AND p = c) AS tp,
         (SELECT count(*) FROM s WHERE p = c) AS called,
         (SELECT count(*) FROM s WHERE a = c) AS support
  FROM classes
)
SELECT c AS class,
       CASE WHEN called > 0 THEN tp / called ELSE 0.0 END AS precision,
       CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
       CASE WHEN called + support > 0 THEN 2 * tp / (called + support) ELSE 0.0 END AS f1,
       support
FROM t
