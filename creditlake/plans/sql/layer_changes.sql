-- Records that the consistent layer of 2025 has and that of 2024 has not, and the other way round.
WITH layers AS (SELECT * FROM (VALUES ('old', TIMESTAMPTZ '2024-01-01 00:00:00+00'), ('new', TIMESTAMPTZ '2025-01-01 00:00:00+00')) t (layer, until)),
known AS (SELECT layer, r.* FROM layers JOIN loan_records r ON received_at < until),
fills AS (SELECT layer, quantile_disc(person_emp_length, 0.5) FILTER (WHERE NOT isnan(person_emp_length)) AS fill FROM known GROUP BY layer),
possible AS (
  SELECT known.* FROM known JOIN fills USING (layer)
  WHERE coalesce(person_age BETWEEN 18 AND 100, true)
    AND coalesce(coalesce(nullif(person_emp_length, 'nan'), fill) <= person_age, true)
    AND coalesce(person_income > 0, true) AND coalesce(loan_amnt > 0, true)
    AND coalesce(isnan(loan_percent_income) OR abs(loan_percent_income - loan_amnt / person_income) <= 0.011, true)
),
kept AS (SELECT DISTINCT ON (layer, application_id) * FROM possible ORDER BY layer, application_id, batch_id DESC)
SELECT 'removed' AS change, * FROM (SELECT * EXCLUDE (layer) FROM kept WHERE layer = 'old' EXCEPT SELECT * EXCLUDE (layer) FROM kept WHERE layer = 'new')
UNION ALL
SELECT 'added' AS change, * FROM (SELECT * EXCLUDE (layer) FROM kept WHERE layer = 'new' EXCEPT SELECT * EXCLUDE (layer) FROM kept WHERE layer = 'old')
