-- Gold rows scored by the fixed scorecard: 0.5 income share, 0.1 interest rate, -0.02 credit history, intercept -2.
WITH g AS (
  SELECT application_id,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g'),
                                              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN CAST(regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS rate,
         CASE WHEN loan_percent_income IS NULL OR isnan(loan_percent_income) THEN 0.0
              ELSE loan_percent_income END AS share,
         coalesce(cb_person_cred_hist_length, 0) AS hist
  FROM loan_records
), m AS (SELECT application_id, -2.0 + 0.5 * share + 0.1 * rate + -0.02 * hist AS margin FROM g)
SELECT application_id, margin,
       1.0 - 1.0 / (1.0 + exp(-margin)) AS p_repaid,
       1.0 / (1.0 + exp(-margin)) AS p_default,
       CAST(CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS prediction
FROM m
