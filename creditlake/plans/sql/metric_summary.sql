-- Accuracy and exact AUC of the margin, with display text rounded half away from zero.
WITH s AS (SELECT * FROM loan_scores WHERE label IS NOT NULL),
c AS (SELECT raw_prediction[2] AS score, count(*) FILTER (WHERE label = 0) AS neg,
             count(*) FILTER (WHERE label = 1) AS pos
      FROM s WHERE raw_prediction[2] IS NOT NULL GROUP BY score),
cum AS (SELECT neg, pos, sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos FROM c),
auc AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(neg * (cum_pos - pos / 2.0)) / (sum(pos) * sum(neg)) END AS v FROM cum),
acc AS (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END AS v FROM s)
SELECT 'Accuracy' AS metric, acc.v AS value, printf('%.2f%%', round(acc.v * 100, 2)) AS display FROM acc
UNION ALL SELECT 'AUC', auc.v, printf('%.2f', round(auc.v, 2)) FROM auc
