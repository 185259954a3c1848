-- Observed default rate against mean P(default) per 0.1-wide probability band (1.0 in the top band).
WITH s AS (
  SELECT CAST(least(floor(probability[2] * 10), 9) AS INTEGER) AS band, probability[2] AS p, label
  FROM loan_scores
  WHERE label IS NOT NULL AND probability[2] IS NOT NULL AND NOT isnan(probability[2])
)
SELECT band / 10.0 AS band_low, (band + 1) / 10.0 AS band_high, count(*) AS rows,
       avg(p) AS mean_predicted, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM s GROUP BY band
