-- The metrics of the bronze and silver checks, over whatever stands for bronze_rows and silver_rows.
SELECT 'BRONZE' AS layer, * FROM (
    UNPIVOT (SELECT resource AS subject, count(*) AS has_rows, count(*) - count(fhir_id) AS null_ids,
                    count(*) - count(row_hash) AS null_hashes,
                    count(*) - count(extraction_timestamp) AS null_timestamps,
                    count(*) - count(DISTINCT (fhir_id, load_date)) AS dupes_per_day
             FROM bronze_rows GROUP BY resource)
    ON COLUMNS(* EXCLUDE subject) INTO NAME check_name VALUE metric)
UNION ALL
SELECT 'SILVER', * FROM (
    UNPIVOT (SELECT resource AS subject, count(*) AS has_rows, count(*) FILTER (scd_is_current) AS current_rows,
                    count(*) FILTER (NOT scd_is_current) AS history_rows,
                    count(DISTINCT fhir_id) FILTER (open_rows > 1) AS multi_current,
                    count(*) FILTER (scd_version < 1) AS bad_versions
             FROM (SELECT *, count(*) FILTER (scd_is_current) OVER (PARTITION BY resource, fhir_id) AS open_rows
                 FROM silver_rows)
             GROUP BY resource)
    ON COLUMNS(* EXCLUDE subject) INTO NAME check_name VALUE metric)
