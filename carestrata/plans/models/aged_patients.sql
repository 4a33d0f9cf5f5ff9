-- Silver patients with their age and age group in 2026.
SELECT *, 2026 - year AS age,
       CASE WHEN age <= 17 THEN 'Pediatric (0-17)' WHEN age <= 35 THEN 'Young Adult (18-35)'
            WHEN age <= 65 THEN 'Adult (35-65)' ELSE 'Senior (65+)' END AS age_group
FROM patients_bronze_to_silver
