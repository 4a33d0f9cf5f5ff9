-- Every landed file, with the name of the table that holds it.
SELECT 'claim_files' AS table_name, * FROM claim_files
UNION ALL BY NAME SELECT 'patient_bundles' AS table_name, * FROM patient_bundles
UNION ALL BY NAME SELECT 'trial_documents' AS table_name, * FROM trial_documents
