-- uses: earlier_versions
WITH sides AS (
    SELECT fhir_id, [code_value, code_display, code_system] AS names, clinical_status = 'active' AS active,
           false AS today
    FROM earlier_versions WHERE resource = 'Condition'
    UNION ALL
    SELECT fhir_id, [code_value, code_display, code_system], clinical_status = 'active', true
    FROM silver_rows WHERE resource = 'Condition' AND scd_is_current
)
SELECT a.names[1] AS condition_code, a.names[2] AS condition_name, a.names[3] AS condition_code_system,
       count(*) FILTER (NOT a.today) AS cases_then, count(*) FILTER (a.today) AS cases_now,
       count(*) FILTER (NOT a.today AND a.active) AS active_then, count(*) FILTER (a.today AND a.active) AS active_now,
       count(*) FILTER (a.today AND b.fhir_id IS NULL) AS added,
       count(*) FILTER (NOT b.today AND a.names IS DISTINCT FROM b.names) AS moved_in,
       count(*) FILTER (b.today AND a.names IS DISTINCT FROM b.names) AS moved_out
FROM sides a LEFT JOIN sides b ON a.fhir_id = b.fhir_id AND a.today <> b.today
GROUP BY ALL
