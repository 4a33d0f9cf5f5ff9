-- The number of rows in each table of every layer.
SELECT 'audit_log' AS table_name, 'bronze' AS layer, count(run_date) AS row_count FROM audit_log_append
UNION ALL SELECT table_name, 'silver', row_count FROM silver_quality_gate
UNION ALL SELECT model_name, if(model_name LIKE 'stg%', 'staging', 'gold'), row_count
          FROM models_run WHERE model_name NOT LIKE 'starter%'
UNION ALL SELECT 'patient_claims_view', 'gold', count(*) FROM unified_view_bridged
