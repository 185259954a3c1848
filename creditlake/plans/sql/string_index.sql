-- Index of each categorical value by falling frequency (ties in byte order); null gets k.
WITH long AS (
  SELECT 'loan_intent' AS "column", loan_intent AS value FROM loan_records
  UNION ALL SELECT 'loan_grade', loan_grade FROM loan_records
  UNION ALL SELECT 'cb_person_default_on_file', cb_person_default_on_file FROM loan_records
), counts AS (
  SELECT "column", value, count(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY "column", value
), vocab AS (
  SELECT "column", value,
         row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) - 1 AS idx,
         count(*) OVER (PARTITION BY "column") AS k
  FROM counts
), sizes AS (SELECT "column", max(k) AS k FROM vocab GROUP BY "column")
SELECT r.application_id, r.batch_id,
       CAST(coalesce(a.idx, (SELECT k FROM sizes WHERE "column" = 'loan_intent')) AS DOUBLE) AS loan_intent_index,
       CAST(coalesce(b.idx, (SELECT k FROM sizes WHERE "column" = 'loan_grade')) AS DOUBLE) AS loan_grade_index,
       CAST(coalesce(c.idx, (SELECT k FROM sizes WHERE "column" = 'cb_person_default_on_file')) AS DOUBLE)
         AS cb_person_default_on_file_index
FROM loan_records r
LEFT JOIN vocab a ON a."column" = 'loan_intent' AND a.value = r.loan_intent
LEFT JOIN vocab b ON b."column" = 'loan_grade' AND b.value = r.loan_grade
LEFT JOIN vocab c ON c."column" = 'cb_person_default_on_file' AND c.value = r.cb_person_default_on_file
