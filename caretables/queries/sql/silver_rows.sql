-- uses: daily_merges, instants
SELECT * REPLACE (
           lower(trim(gender, ' ')) AS gender,
           lower(trim(status, ' ')) AS status,
           lower(trim(clinical_status, ' ')) AS clinical_status,
           coalesce(active, true) AS active,
           array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(family_name, ' '), ' ')],
               ' ')
               AS family_name,
           try_cast(regexp_extract(birth_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS birth_date,
           try_cast(regexp_extract(recorded_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS recorded_date,
           (SELECT instant FROM instants WHERE text = period_start) AS period_start,
           (SELECT instant FROM instants WHERE text = period_end) AS period_end,
           (SELECT instant FROM instants WHERE text = effective_dt) AS effective_dt,
           (SELECT instant FROM instants WHERE text = onset_datetime) AS onset_datetime),
       run_day + INTERVAL 6 HOUR AS scd_start_date,
       lead(run_day) OVER runs + INTERVAL 6 HOUR AS scd_end_date,
       lead(run_day) OVER runs IS NULL AS scd_is_current,
       (row_number() OVER runs)::INT AS scd_version
FROM daily_merges
WHERE action <> 'unchanged'
WINDOW runs AS (PARTITION BY resource, fhir_id ORDER BY run_day)
