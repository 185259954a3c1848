-- P(default), the second entry of the probability pair, for every scored row.
SELECT application_id, label,
       CASE WHEN len(probability) >= 2 THEN probability[2] END AS p_default
FROM loan_scores
