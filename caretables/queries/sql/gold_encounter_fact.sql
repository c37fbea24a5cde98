-- uses: silver_encounter, gold_patient_profile
WITH timed AS (
    SELECT *, floor(epoch(period_end))::BIGINT - floor(epoch(period_start))::BIGINT AS seconds
    FROM silver_encounter WHERE scd_is_current
)
SELECT patient_id, fhir_id AS encounter_id, status AS encounter_status, class_code AS encounter_class,
       type_display AS encounter_type, period_start AS encounter_start, period_end AS encounter_end,
       sign(seconds) * ((abs(seconds) + 18) // 36) / 100 AS duration_hours, timed.load_date, gender, age_years,
       family_name
FROM timed LEFT JOIN (FROM gold_patient_profile WHERE patient_id <> '') USING (patient_id)
