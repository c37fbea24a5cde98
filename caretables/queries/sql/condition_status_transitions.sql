-- uses: silver_condition
WITH firsts AS (
    SELECT * FROM silver_condition
    QUALIFY scd_version = 1
         OR clinical_status IS DISTINCT FROM lag(clinical_status) OVER (PARTITION BY fhir_id ORDER BY scd_version)
)
SELECT a.clinical_status AS from_status, b.clinical_status AS to_status, count(*) AS transitions,
       count(DISTINCT b.fhir_id) AS conditions,
       avg(date_diff('day', a.scd_start_date, b.scd_start_date)) AS avg_days_held
FROM firsts b ASOF JOIN firsts a ON a.fhir_id = b.fhir_id AND b.scd_version > a.scd_version
GROUP BY ALL
