-- uses: silver_rows
WITH days AS (
    SELECT resource, load_day AS load_date, count(*) AS raw_rows, count(reason) AS rejected_rows
    FROM screened_records GROUP BY resource, load_day
), contents AS (
    SELECT resource, load_date, count(*) AS n
    FROM (SELECT resource, min(load_date) AS load_date FROM accepted_records GROUP BY resource, fhir_id, row_hash)
    GROUP BY ALL
), versions AS (
    SELECT resource, load_date, count(*) AS n, count(*) FILTER (scd_is_current) AS still_current FROM silver_rows
    GROUP BY ALL
)
SELECT days.*, coalesce(contents.n, 0) AS new_contents, raw_rows - rejected_rows - new_contents AS redundant_rows,
       coalesce(versions.n, 0) AS silver_versions, coalesce(still_current, 0) AS current_versions
FROM days LEFT JOIN contents USING (resource, load_date) LEFT JOIN versions USING (resource, load_date)
