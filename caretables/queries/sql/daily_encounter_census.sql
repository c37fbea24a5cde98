-- uses: gold_encounter_fact
WITH presence AS (
    SELECT *, unnest(generate_series(encounter_start::DATE, least(encounter_end::DATE, DATE '2024-06-01'),
               INTERVAL 1 DAY))::DATE
                  AS census_date
    FROM gold_encounter_fact
    WHERE encounter_status IN ('finished', 'in-progress')
        AND coalesce(encounter_end >= encounter_start, encounter_status <> 'finished')
)
SELECT census_date, encounter_class, count(*) AS present,
       count(*) FILTER (encounter_start::DATE = census_date) AS started,
       count(*) FILTER (encounter_end::DATE = census_date) AS ended, count(DISTINCT nullif(patient_id, '')) AS patients
FROM presence
GROUP BY ALL
