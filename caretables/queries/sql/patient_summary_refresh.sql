-- uses: gold_patient_summary
WITH yesterday AS (
    SELECT * FROM silver_rows WHERE load_date < DATE '2024-06-01'
    QUALIFY scd_version = max(scd_version) OVER (PARTITION BY resource, fhir_id)
), stored AS (
    SELECT p.fhir_id AS patient_id,
           (p.scd_version,
            count(*) FILTER (f.resource = 'Encounter'),
            min(f.period_start) FILTER (f.resource = 'Encounter'),
            max(f.period_start) FILTER (f.resource = 'Encounter'),
            count(*) FILTER (f.resource = 'Observation'),
            count(*) FILTER (f.resource = 'Condition' AND f.clinical_status = 'active'),
            coalesce(list_sort(list(f.code_display)
                FILTER (f.resource = 'Condition' AND f.clinical_status = 'active' AND f.code_display IS NOT NULL)),
                [])) AS figures
    FROM yesterday p LEFT JOIN yesterday f ON nullif(f.patient_id, '') = p.fhir_id
    WHERE p.resource = 'Patient'
    GROUP BY p.fhir_id, p.scd_version
)
SELECT s.*, if(stored.patient_id IS NULL, 'insert', 'update') AS change
FROM gold_patient_summary s LEFT JOIN stored ON stored.patient_id = s.patient_id
WHERE figures IS DISTINCT FROM (scd_version, total_encounters, first_encounter_date, latest_encounter_date,
                                total_observations, active_conditions, coalesce(condition_list, []))
