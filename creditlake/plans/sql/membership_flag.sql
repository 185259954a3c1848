-- Home-owner flag: 1 exactly for OWN or MORTGAGE.
SELECT application_id, batch_id, person_home_ownership,
       CASE WHEN person_home_ownership IN ('OWN', 'MORTGAGE') THEN 1 ELSE 0 END AS is_home_owner
FROM loan_records
