-- Values strictly beyond the whiskers of their (variable, outcome) box, one row per gold row and variable.
WITH g AS (
  SELECT application_id, loan_status AS label,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g'),
                                              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN CAST(regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS loan_int_rate,
         CASE WHEN loan_percent_income IS NULL OR isnan(loan_percent_income) THEN 0.0
              ELSE loan_percent_income END AS loan_percent_income
  FROM loan_records WHERE loan_status IS NOT NULL
),
long AS (
  SELECT 'loan_int_rate' AS variable, label, loan_int_rate AS value, application_id FROM g
  UNION ALL SELECT 'loan_percent_income', label, loan_percent_income, application_id FROM g
), q AS (
  SELECT variable, label, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY variable, label
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
w AS (
  SELECT f.variable, f.label, f.n, f.mean, f.q1, f.median, f.q3,
         least(coalesce(min(l.value) FILTER (WHERE l.value >= f.lf), f.q1), f.q1) AS lower_whisker,
         greatest(coalesce(max(l.value) FILTER (WHERE l.value <= f.uf), f.q3), f.q3) AS upper_whisker
  FROM f JOIN long l ON l.variable = f.variable AND l.label = f.label
  GROUP BY f.variable, f.label, f.n, f.mean, f.q1, f.median, f.q3, f.lf, f.uf
)
SELECT l.variable, l.label, l.value, l.application_id
FROM long l JOIN w ON l.variable = w.variable AND l.label = w.label
WHERE l.value < w.lower_whisker OR l.value > w.upper_whisker
