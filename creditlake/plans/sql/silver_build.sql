-- Silver: employment gaps filled with the exact lower median, seven numeric columns pinned.
WITH m AS (
  SELECT quantile_disc(v, 0.5) AS fill
  FROM (SELECT CASE WHEN NOT isnan(person_emp_length) THEN person_emp_length END AS v FROM loan_records)
)
SELECT application_id, batch_id, branch_code, applied_at, received_at, source_file,
       person_age,
       CAST(person_income AS DOUBLE) AS person_income,
       person_home_ownership,
       CASE WHEN (person_emp_length IS NULL OR isnan(person_emp_length)) AND m.fill IS NOT NULL THEN m.fill
            ELSE person_emp_length END AS person_emp_length,
       loan_intent, loan_grade,
       CAST(loan_amnt AS DOUBLE) AS loan_amnt,
       CASE WHEN regexp_full_match(regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS loan_int_rate,
       loan_status,
       loan_percent_income,
       cb_person_default_on_file,
       cb_person_cred_hist_length
FROM loan_records, m
