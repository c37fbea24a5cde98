-- uses: flat_records
WITH ranked AS (
    SELECT resource, fhir_id, last_updated,
           (row_number() OVER (PARTITION BY resource ORDER BY last_updated DESC, fhir_id))::INT AS place,
           count(*) OVER (PARTITION BY resource) AS window_total
    FROM flat_records
    WHERE age_rank = 1 AND last_updated::DATE BETWEEN DATE '2024-05-30' AND DATE '2024-06-01'
)
SELECT resource, fhir_id, last_updated, place, (place + 19) // 20 AS page_number, window_total FROM ranked
WHERE place <= 100
