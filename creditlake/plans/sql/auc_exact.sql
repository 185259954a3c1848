-- Exact AUC of P(default): chance a positive outscores a negative, ties counting one half.
WITH s AS (SELECT probability[2] AS score, label FROM loan_scores
           WHERE label IS NOT NULL AND probability[2] IS NOT NULL),
c AS (SELECT score, count(*) FILTER (WHERE label = 0) AS neg, count(*) FILTER (WHERE label = 1) AS pos
      FROM s GROUP BY score),
cum AS (SELECT neg, pos, sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos FROM c)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (cum_pos - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum
