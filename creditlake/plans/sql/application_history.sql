-- Every version of an application's record with the period in which it was the valid one.
WITH versions AS (SELECT DISTINCT ON (application_id, batch_id) * FROM loan_records)
SELECT application_id, batch_id, received_at AS valid_from,
       (SELECT min(l.received_at) FROM versions l WHERE l.application_id = v.application_id AND l.batch_id > v.batch_id) AS valid_to,
       person_age, person_income, person_home_ownership, person_emp_length, loan_intent, loan_grade, loan_amnt,
       loan_int_rate, loan_status, loan_percent_income, cb_person_default_on_file, cb_person_cred_hist_length
FROM versions v
WHERE NOT EXISTS (
  SELECT 1 FROM versions l
  WHERE l.application_id = v.application_id AND l.batch_id > v.batch_id AND l.received_at <= v.received_at
)
