-- Loans, defaults and default rate per originating branch (rows with a known status).
SELECT branch_code, count(*) AS loans, count(*) FILTER (WHERE loan_status = 1) AS defaults,
       count(*) FILTER (WHERE loan_status = 1) / count(*) AS default_rate
FROM loan_records WHERE loan_status IS NOT NULL
GROUP BY branch_code
