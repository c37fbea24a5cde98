-- uses: silver_observation, silver_patient
SELECT o.fhir_id AS observation_id, o.scd_version AS observation_version, o.scd_start_date AS loaded_at, o.patient_id,
       p.scd_version AS patient_version, p.gender, p.family_name, p.active
FROM silver_observation o
LEFT JOIN silver_patient p
       ON p.fhir_id = nullif(o.patient_id, '')
      AND p.scd_start_date <= o.scd_start_date AND coalesce(p.scd_end_date > o.scd_start_date, true)
