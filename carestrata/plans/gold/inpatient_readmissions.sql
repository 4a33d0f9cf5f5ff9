-- Each inpatient stay with the patient's next admission.
WITH stays AS (
    SELECT encounter_id, patient_id, facility_id, started_at, ended_at
    FROM fhir_encounters_silver
    WHERE class_code = 'IMP' AND patient_id IS NOT NULL AND ended_at >= started_at
), followed AS (
    SELECT stay.*, min(later.started_at) AS next_admission_at
    FROM stays stay LEFT JOIN stays later ON later.patient_id = stay.patient_id AND later.started_at > stay.ended_at
    GROUP BY ALL
)
SELECT *, coalesce(epoch(next_admission_at) - epoch(ended_at) <= 720 * 3600, false) AS readmitted FROM followed
