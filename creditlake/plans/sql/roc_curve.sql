-- False- and true-positive counts and rates at every distinct P(default), plus the +Infinity origin.
WITH s AS (SELECT probability[2] AS score, label FROM loan_scores
           WHERE label IS NOT NULL AND probability[2] IS NOT NULL),
c AS (SELECT score, count(*) FILTER (WHERE label = 0) AS neg, count(*) FILTER (WHERE label = 1) AS pos
      FROM s GROUP BY score),
tot AS (SELECT sum(neg) AS n, sum(pos) AS p FROM c),
pts AS (
  SELECT score AS threshold,
         CAST(sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS fp,
         CAST(sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS tp
  FROM c
  UNION ALL SELECT CAST('Infinity' AS DOUBLE), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
)
SELECT threshold, fp, tp,
       CASE WHEN n > 0 THEN fp / n END AS fpr,
       CASE WHEN p > 0 THEN tp / p END AS tpr
FROM pts, tot
