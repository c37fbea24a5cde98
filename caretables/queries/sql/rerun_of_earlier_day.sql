-- uses: raw_records=delivered_records, instants
WITH folders AS (
    SELECT run_day, resource, load_date, max(delivery) AS delivery
    FROM (SELECT DISTINCT delivery.day AS run_day FROM raw_records) JOIN raw_records ON delivery.day <= run_day
    GROUP BY ALL
), offered AS (
    SELECT run_day, resource, fhir_id, sha256(raw_json) AS row_hash, instant, load_day
    FROM folders JOIN screened_records USING (resource, load_date, delivery)
    LEFT JOIN instants ON text = extraction_timestamp
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_day, resource, fhir_id
                               ORDER BY instant DESC NULLS LAST, load_day DESC, row_hash DESC) = 1
), changes AS (
    SELECT * FROM offered
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY resource, fhir_id ORDER BY run_day)
)
SELECT resource, fhir_id, row_hash, instant AS extraction_timestamp, load_day AS load_date,
       run_day + INTERVAL 6 HOUR AS scd_start_date, lead(run_day) OVER runs + INTERVAL 6 HOUR AS scd_end_date,
       lead(run_day) OVER runs IS NULL AS scd_is_current, (row_number() OVER runs)::INT AS scd_version,
       arg_max(row_hash, run_day) OVER (PARTITION BY resource, fhir_id) AS bronze_hash
FROM changes WINDOW runs AS (PARTITION BY resource, fhir_id ORDER BY run_day)
