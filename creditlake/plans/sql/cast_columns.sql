-- Numeric loan columns pinned to int or double; text that is not a plain decimal number is null.
SELECT application_id, batch_id,
       person_age, loan_status, cb_person_cred_hist_length,
       CAST(person_income AS DOUBLE) AS person_income,
       CAST(loan_amnt AS DOUBLE) AS loan_amnt,
       CASE WHEN regexp_full_match(regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS loan_int_rate,
       loan_percent_income
FROM loan_records
