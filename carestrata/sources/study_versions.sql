-- One row per study of the readable trial documents. "recency" is 1 for the latest study of a trial.
WITH listed AS (
    SELECT file_id, received_at, generate_subscripts(studies, 1) AS position,
           json_extract(unnest(studies), '$.protocolSection') AS protocol
    FROM files_as_json
    WHERE table_name = 'trial_documents'
), flat AS (
    SELECT *, protocol ->> '$.identificationModule.nctId' AS nct_id,
           protocol ->> '$.identificationModule.briefTitle' AS title,
           protocol ->> '$.statusModule.overallStatus' AS status,
           protocol ->> '$.statusModule.startDateStruct.date' AS start_date
    FROM listed
)
SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY received_at DESC, file_id DESC, position DESC) AS recency
FROM flat
