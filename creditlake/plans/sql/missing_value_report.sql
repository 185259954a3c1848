-- Nulls, NaN and unparseable text per raw loan column.
WITH r AS (SELECT * FROM loan_records), n AS (SELECT count(*) AS c FROM r)
SELECT 'person_age' AS "column", n.c AS rows, (SELECT count(*) FROM r WHERE person_age IS NULL) AS nulls, 0 AS nan, 0 AS unparseable FROM n
UNION ALL SELECT 'person_income', n.c, (SELECT count(*) FROM r WHERE person_income IS NULL), 0, 0 FROM n
UNION ALL SELECT 'person_home_ownership', n.c, (SELECT count(*) FROM r WHERE person_home_ownership IS NULL), 0, 0 FROM n
UNION ALL SELECT 'person_emp_length', n.c, (SELECT count(*) FROM r WHERE person_emp_length IS NULL),
                 (SELECT count(*) FROM r WHERE isnan(person_emp_length)), 0 FROM n
UNION ALL SELECT 'loan_intent', n.c, (SELECT count(*) FROM r WHERE loan_intent IS NULL), 0, 0 FROM n
UNION ALL SELECT 'loan_grade', n.c, (SELECT count(*) FROM r WHERE loan_grade IS NULL), 0, 0 FROM n
UNION ALL SELECT 'loan_amnt', n.c, (SELECT count(*) FROM r WHERE loan_amnt IS NULL), 0, 0 FROM n
UNION ALL SELECT 'loan_int_rate', n.c, (SELECT count(*) FROM r WHERE loan_int_rate IS NULL), 0,
                 (SELECT count(*) FROM r WHERE loan_int_rate IS NOT NULL AND NOT regexp_full_match(
                    regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g'),
                    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) FROM n
UNION ALL SELECT 'loan_status', n.c, (SELECT count(*) FROM r WHERE loan_status IS NULL), 0, 0 FROM n
UNION ALL SELECT 'loan_percent_income', n.c, (SELECT count(*) FROM r WHERE loan_percent_income IS NULL),
                 (SELECT count(*) FROM r WHERE isnan(loan_percent_income)), 0 FROM n
UNION ALL SELECT 'cb_person_default_on_file', n.c, (SELECT count(*) FROM r WHERE cb_person_default_on_file IS NULL), 0, 0 FROM n
UNION ALL SELECT 'cb_person_cred_hist_length', n.c, (SELECT count(*) FROM r WHERE cb_person_cred_hist_length IS NULL), 0, 0 FROM n
