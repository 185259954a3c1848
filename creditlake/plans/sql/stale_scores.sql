-- Scores whose application had other inputs, or none, in the record known at scoring time.
WITH versions AS (SELECT DISTINCT ON (application_id, batch_id) * FROM loan_records),
batches AS (
  SELECT s.application_id, any_value(s.scored_at) AS scored_at,
         max(v.batch_id) FILTER (WHERE v.received_at <= s.scored_at) AS scored_batch, max(v.batch_id) AS current_batch
  FROM loan_scores s LEFT JOIN versions v USING (application_id)
  GROUP BY s.application_id
)
SELECT b.*, NOT coalesce(
    o.person_age IS NOT DISTINCT FROM n.person_age AND o.person_income IS NOT DISTINCT FROM n.person_income
    AND o.person_home_ownership IS NOT DISTINCT FROM n.person_home_ownership
    AND o.person_emp_length IS NOT DISTINCT FROM n.person_emp_length AND o.loan_intent IS NOT DISTINCT FROM n.loan_intent
    AND o.loan_grade IS NOT DISTINCT FROM n.loan_grade AND o.loan_amnt IS NOT DISTINCT FROM n.loan_amnt
    AND o.loan_int_rate IS NOT DISTINCT FROM n.loan_int_rate
    AND o.loan_percent_income IS NOT DISTINCT FROM n.loan_percent_income
    AND o.cb_person_default_on_file IS NOT DISTINCT FROM n.cb_person_default_on_file
    AND o.cb_person_cred_hist_length IS NOT DISTINCT FROM n.cb_person_cred_hist_length
    AND o.application_id IS NOT NULL, false) AS stale
FROM batches b
LEFT JOIN versions o ON o.application_id = b.application_id AND o.batch_id = b.scored_batch
LEFT JOIN versions n ON n.application_id = b.application_id AND n.batch_id = b.current_batch
