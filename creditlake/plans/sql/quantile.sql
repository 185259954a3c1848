-- Exact lower median of employment length (value at position ceil(n/2)).
SELECT count(v) AS n, CAST(quantile_disc(v, 0.5) AS DOUBLE) AS median
FROM (SELECT CASE WHEN NOT isnan(person_emp_length) THEN person_emp_length END AS v FROM loan_records)
