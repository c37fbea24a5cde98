-- uses: gold_encounter_fact
SELECT encounter_class, count(*) AS total, round(sum((duration_hours * 100)::BIGINT) / count(*)) / 100 AS avg_hours,
       max(duration_hours) AS max_hours
FROM gold_encounter_fact
WHERE duration_hours IS NOT NULL
GROUP BY ALL
