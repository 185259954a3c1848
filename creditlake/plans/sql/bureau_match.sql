-- The application that agrees best with each report of the bureau, in at least eight of ten columns.
WITH records AS (
  SELECT DISTINCT application_id, CAST(applied_at AT TIME ZONE 'UTC' AS DATE) AS day, person_age, person_income,
         lower(trim(person_home_ownership)) AS home, nullif(person_emp_length, 'nan') AS emp, lower(trim(loan_intent)) AS intent,
         lower(trim(loan_grade)) AS grade, loan_amnt, lower(trim(cb_person_default_on_file)) AS earlier, cb_person_cred_hist_length AS hist,
         CASE WHEN regexp_full_match(regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(loan_int_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate
  FROM loan_records
),
pairs AS (
  SELECT report_id, application_id, max(
      coalesce(CAST(b.person_age = r.person_age AS INT), 0) + coalesce(CAST(b.person_income = r.person_income AS INT), 0)
    + coalesce(CAST(lower(trim(b.person_home_ownership)) = home AS INT), 0) + coalesce(CAST(b.person_emp_length = emp AS INT), 0)
    + coalesce(CAST(lower(trim(b.loan_intent)) = intent AS INT), 0) + coalesce(CAST(lower(trim(b.loan_grade)) = grade AS INT), 0)
    + coalesce(CAST(b.loan_amnt = r.loan_amnt AS INT), 0) + coalesce(CAST(b.loan_int_rate = rate AS INT), 0)
    + coalesce(CAST(lower(trim(b.cb_person_default_on_file)) = earlier AS INT), 0)
    + coalesce(CAST(b.cb_person_cred_hist_length = hist AS INT), 0)) AS agreement
  FROM bureau_loans b JOIN records r ON r.day IN (b.opened_on - 1, b.opened_on, b.opened_on + 1)
  GROUP BY report_id, application_id
  HAVING agreement >= 8
),
best AS (
  SELECT report_id, count(*) AS candidates, max(agreement) AS agreement,
         CASE WHEN count(*) FILTER (WHERE agreement = highest) = 1 THEN max(application_id) FILTER (WHERE agreement = highest) END AS application_id
  FROM (SELECT *, max(agreement) OVER (PARTITION BY report_id) AS highest FROM pairs)
  GROUP BY report_id
)
SELECT report_id, application_id, agreement, coalesce(candidates, 0) AS candidates, loan_status AS bureau_status
FROM bureau_loans LEFT JOIN best USING (report_id)
