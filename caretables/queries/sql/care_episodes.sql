-- uses: gold_encounter_fact
WITH spans AS (
    SELECT *, greatest(encounter_start, encounter_end) AS finish
    FROM gold_encounter_fact WHERE patient_id <> '' AND encounter_start IS NOT NULL
), openings AS (
    SELECT patient_id, encounter_start, (row_number() OVER (PARTITION BY patient_id ORDER BY encounter_start))::INT
               AS episode_number
    FROM (SELECT DISTINCT patient_id, encounter_start FROM spans) s
    WHERE NOT EXISTS (SELECT 1 FROM spans e WHERE e.patient_id = s.patient_id AND e.encounter_start < s.encounter_start
                                              AND e.finish + INTERVAL 48 HOUR >= s.encounter_start)
)
SELECT s.patient_id, episode_number, min(s.encounter_start) AS episode_start, max(finish) AS episode_end,
       count(*) AS encounters, count(*) FILTER (encounter_class = 'IMP') > 0 AS inpatient
FROM spans s ASOF JOIN openings o ON o.patient_id = s.patient_id AND s.encounter_start >= o.encounter_start
GROUP BY ALL
