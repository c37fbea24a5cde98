-- uses: silver_patient
SELECT f.patient_id, p.load_date AS patient_load_date, min(f.load_date) AS first_fact_date,
       count(DISTINCT (f.resource, f.fhir_id)) AS early_facts, (p.load_date - min(f.load_date))::INT AS wait_days
FROM silver_rows f LEFT JOIN silver_patient p ON p.fhir_id = f.patient_id AND p.scd_version = 1
WHERE f.resource <> 'Patient' AND f.patient_id <> '' AND coalesce(f.load_date < p.load_date, true)
GROUP BY f.patient_id, p.load_date
