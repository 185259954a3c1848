-- Every stored loan record with its stored columns and types.
SELECT * FROM loan_records
