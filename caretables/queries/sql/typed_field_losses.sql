-- uses: silver_rows
WITH latest AS (SELECT * FROM silver_rows WHERE scd_is_current), cells (resource, field, text, typed, is_time) AS (
    SELECT resource, 'birth_date', doc ->> '$.birthDate', birth_date::VARCHAR, false FROM latest
    WHERE resource = 'Patient'
    UNION ALL SELECT resource, 'active', doc ->> '$.active', active::VARCHAR, false
              FROM flat_records WHERE resource = 'Patient' AND age_rank = 1
    UNION ALL SELECT resource, 'period_start', doc ->> '$.period.start', period_start::VARCHAR, true
              FROM latest WHERE resource = 'Encounter'
    UNION ALL SELECT resource, 'period_end', doc ->> '$.period.end', period_end::VARCHAR, true
              FROM latest WHERE resource = 'Encounter'
    UNION ALL SELECT resource, 'effective_dt', doc ->> '$.effectiveDateTime', effective_dt::VARCHAR, true
              FROM latest WHERE resource = 'Observation'
    UNION ALL SELECT resource, 'value_quantity', doc ->> '$.valueQuantity.value', value_quantity::VARCHAR, false
              FROM latest WHERE resource = 'Observation'
    UNION ALL SELECT resource, 'onset_datetime', doc ->> '$.onsetDateTime', onset_datetime::VARCHAR, true
              FROM latest WHERE resource = 'Condition'
    UNION ALL SELECT resource, 'recorded_date', doc ->> '$.recordedDate', recorded_date::VARCHAR, false
              FROM latest WHERE resource = 'Condition'
)
SELECT resource, field, count(*) AS records, count(*) - count(text) AS absent, count(typed) AS converted,
       count(text) - count(typed) AS lost, count(typed) FILTER (is_time AND length(text) <= 10) AS padded
FROM cells
GROUP BY ALL
