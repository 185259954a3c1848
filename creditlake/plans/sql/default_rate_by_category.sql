-- Default rate per value (null included) of each categorical column.
WITH rows AS (SELECT * FROM loan_records WHERE loan_status IS NOT NULL),
long AS (
  SELECT 'loan_intent' AS "column", loan_intent AS value, loan_status FROM rows
  UNION ALL SELECT 'loan_grade', loan_grade, loan_status FROM rows
  UNION ALL SELECT 'cb_person_default_on_file', cb_person_default_on_file, loan_status FROM rows
  UNION ALL SELECT 'person_home_ownership', person_home_ownership, loan_status FROM rows
)
SELECT "column", value, count(*) AS loans,
       count(*) FILTER (WHERE loan_status = 1) AS defaults,
       count(*) FILTER (WHERE loan_status = 1) / count(*) AS default_rate
FROM long GROUP BY "column", value
