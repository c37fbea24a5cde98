-- uses: silver_rows, gold_patient_profile
WITH facts AS (
    SELECT f.*, p.date_of_birth,
           CASE resource WHEN 'Encounter' THEN period_start
                         WHEN 'Observation' THEN effective_dt
                         ELSE onset_datetime END AS happened_at
    FROM silver_rows f LEFT JOIN gold_patient_profile p ON p.patient_id = nullif(f.patient_id, '')
    WHERE scd_is_current AND resource <> 'Patient'
), flagged AS (
    SELECT *, 'before_birth' AS problem FROM facts WHERE happened_at < date_of_birth
    UNION ALL SELECT *, 'in_future' FROM facts WHERE happened_at >= DATE '2024-06-02'
    UNION ALL SELECT *, 'ends_before_start' FROM facts WHERE resource = 'Encounter' AND period_end < period_start
    UNION ALL SELECT *, 'ends_in_future' FROM facts
              WHERE resource = 'Encounter' AND status = 'finished' AND period_end >= DATE '2024-06-02'
)
SELECT resource, fhir_id, problem, patient_id, happened_at FROM flagged
