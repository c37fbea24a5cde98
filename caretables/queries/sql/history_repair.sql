-- uses: inherited_silver
WITH survivors AS (
    SELECT * EXCLUDE (resource) FROM inherited_silver
    QUALIFY row_number() OVER (
        PARTITION BY fhir_id, scd_start_date
        ORDER BY scd_version DESC, row_hash DESC, scd_end_date DESC NULLS FIRST, gender DESC, birth_date DESC,
                 active DESC, family_name DESC, given_names DESC, language DESC, raw_json DESC,
                 extraction_timestamp DESC, api_url_or_params DESC, load_date DESC, resource_type DESC,
                 scd_is_current DESC) = 1
), chained AS (
    SELECT *, lead(scd_start_date) OVER starts AS next_start, (row_number() OVER starts)::INT AS place
    FROM survivors WINDOW starts AS (PARTITION BY fhir_id ORDER BY scd_start_date)
)
SELECT * EXCLUDE (next_start, place)
         REPLACE (next_start AS scd_end_date, next_start IS NULL AS scd_is_current, place AS scd_version),
       scd_version AS stored_version,
       scd_version <> place OR scd_end_date IS DISTINCT FROM next_start OR scd_is_current <> (next_start IS NULL)
           AS repaired
FROM chained
