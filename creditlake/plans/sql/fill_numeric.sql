-- Numeric features after the casts, null and NaN set to zero.
WITH typed AS (
  SELECT application_id, batch_id, person_age, cb_person_cred_hist_length, person_emp_length,
         CAST(person_income AS DOUBLE) AS person_income,
         CAST(loan_amnt AS DOUBLE) AS loan_amnt,
         CASE WHEN regexp_full_match(regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS loan_int_rate,
         loan_percent_income
  FROM loan_records
)
SELECT application_id, batch_id,
       coalesce(person_age, 0) AS person_age,
       CASE WHEN person_income IS NULL OR isnan(person_income) THEN 0.0 ELSE person_income END AS person_income,
       CASE WHEN person_emp_length IS NULL OR isnan(person_emp_length) THEN 0.0 ELSE person_emp_length END AS person_emp_length,
       CASE WHEN loan_amnt IS NULL OR isnan(loan_amnt) THEN 0.0 ELSE loan_amnt END AS loan_amnt,
       CASE WHEN loan_int_rate IS NULL OR isnan(loan_int_rate) THEN 0.0 ELSE loan_int_rate END AS loan_int_rate,
       CASE WHEN loan_percent_income IS NULL OR isnan(loan_percent_income) THEN 0.0 ELSE loan_percent_income END AS loan_percent_income,
       coalesce(cb_person_cred_hist_length, 0) AS cb_person_cred_hist_length
FROM typed
