-- Loans, amounts and default rate by UTC month, cleaned intent and grade, with subtotals.
WITH latest AS (
  SELECT * FROM loan_records
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY batch_id DESC) = 1
),
loans AS (
  SELECT CAST(date_trunc('month', applied_at AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(nullif(upper(regexp_replace(loan_intent, '[\s\x{00A0}]', '', 'g')), ''), 'UNKNOWN') AS intent,
         coalesce(nullif(upper(regexp_replace(loan_grade, '[\s\x{00A0}]', '', 'g')), ''), 'UNKNOWN') AS grade,
         loan_amnt, loan_status
  FROM latest
)
SELECT month, intent, grade, count(*) AS loans, CAST(coalesce(sum(loan_amnt), 0) AS BIGINT) AS amount,
       count(loan_status) AS known, count(*) FILTER (WHERE loan_status = 1) AS defaults,
       count(*) FILTER (WHERE loan_status = 1) / nullif(count(loan_status), 0) AS default_rate
FROM loans
GROUP BY GROUPING SETS ((month, intent, grade), (month, intent), (month, grade), (month))
