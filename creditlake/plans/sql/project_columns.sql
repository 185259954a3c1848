-- Model columns as stored, target renamed to label.
SELECT application_id, person_age, person_income, person_emp_length, loan_amnt, loan_int_rate,
       loan_percent_income, cb_person_cred_hist_length, loan_status AS label
FROM loan_records
