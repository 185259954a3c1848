-- First five records by application then batch (copies are identical, so ties do not matter).
SELECT application_id, batch_id, branch_code, loan_grade, loan_status
FROM loan_records ORDER BY application_id, batch_id LIMIT 5
