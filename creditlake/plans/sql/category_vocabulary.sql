-- Category vocabularies: values by falling row count, ties in byte order, indices from 0.
WITH long AS (
  SELECT 'loan_intent' AS "column", loan_intent AS value FROM loan_records
  UNION ALL SELECT 'loan_grade', loan_grade FROM loan_records
  UNION ALL SELECT 'cb_person_default_on_file', cb_person_default_on_file FROM loan_records
), counts AS (
  SELECT "column", value, count(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY "column", value
)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx,
       rows
FROM counts
