-- Employment length with null and NaN filled by the exact lower median.
WITH m AS (
  SELECT quantile_disc(v, 0.5) AS fill
  FROM (SELECT CASE WHEN NOT isnan(person_emp_length) THEN person_emp_length END AS v FROM loan_records)
)
SELECT application_id, batch_id,
       CASE WHEN person_emp_length IS NULL OR isnan(person_emp_length) THEN m.fill ELSE person_emp_length END
         AS person_emp_length
FROM loan_records, m
