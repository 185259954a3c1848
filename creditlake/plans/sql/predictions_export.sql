-- Label, prediction and both class probabilities of every scored row.
SELECT application_id, label, prediction,
       CASE WHEN len(probability) >= 1 THEN probability[1] END AS p_repaid,
       CASE WHEN len(probability) >= 2 THEN probability[2] END AS p_default
FROM loan_scores
