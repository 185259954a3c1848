-- Housing status with null replaced by OTHER.
SELECT application_id, batch_id, coalesce(person_home_ownership, 'OTHER') AS person_home_ownership
FROM loan_records
