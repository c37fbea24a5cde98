-- uses: gold_patient_summary
SELECT gender, count(*) AS patient_count, avg(age_years) AS avg_age, sum(total_encounters)::BIGINT AS total_encounters
FROM gold_patient_summary
GROUP BY ALL
