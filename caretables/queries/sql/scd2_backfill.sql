-- uses: accepted_records
WITH moments AS (
    SELECT resource, fhir_id, first(row_hash ORDER BY load_date DESC, row_hash DESC) AS row_hash,
           extraction_timestamp AS scd_start_date
    FROM accepted_records WHERE extraction_timestamp IS NOT NULL
    GROUP BY resource, fhir_id, extraction_timestamp
), changes AS (
    SELECT * FROM moments
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY resource, fhir_id ORDER BY scd_start_date)
)
SELECT *, lead(scd_start_date) OVER w AS scd_end_date, lead(scd_start_date) OVER w IS NULL AS scd_is_current,
       (row_number() OVER w)::INT AS scd_version
FROM changes
WINDOW w AS (PARTITION BY resource, fhir_id ORDER BY scd_start_date)
