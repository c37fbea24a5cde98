-- uses: gold_patient_profile, gold_condition_fact
WITH people AS (
    SELECT patient_id, gender,
           CASE WHEN age_years BETWEEN 0 AND 17 THEN '0-17' WHEN age_years BETWEEN 18 AND 44 THEN '18-44'
                WHEN age_years BETWEEN 45 AND 64 THEN '45-64' WHEN age_years > 64 THEN '65+'
                    ELSE 'unknown' END AS age_band
    FROM gold_patient_profile
), strata AS (
    SELECT *, count(*) OVER (PARTITION BY breakdown, gender, age_band) AS population
    FROM (SELECT patient_id, 'gender_age' AS breakdown, gender, age_band FROM people
          UNION ALL SELECT patient_id, 'gender', gender, NULL FROM people
          UNION ALL SELECT patient_id, 'age', NULL, age_band FROM people
          UNION ALL SELECT patient_id, 'all', NULL, NULL FROM people)
)
SELECT condition_code_system, condition_code, breakdown, gender, age_band, count(DISTINCT patient_id) AS patients,
       population,
       1000 * count(DISTINCT patient_id) / population AS per_thousand
FROM gold_condition_fact JOIN strata USING (patient_id)
WHERE clinical_status = 'active' AND condition_code IS NOT NULL
GROUP BY condition_code_system, condition_code, breakdown, gender, age_band, population
