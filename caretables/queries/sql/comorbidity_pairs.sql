-- uses: gold_condition_fact
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY disease) AS holders
    FROM (SELECT DISTINCT patient_id, concat(condition_code_system, '|', condition_code) AS disease
          FROM gold_condition_fact WHERE clinical_status = 'active' AND patient_id <> '' AND condition_code IS NOT NULL)
)
SELECT a.disease AS disease_a, b.disease AS disease_b, count(*) AS patients_both, a.holders AS patients_a,
       b.holders AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM held) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.patient_id = b.patient_id AND a.disease < b.disease
GROUP BY a.disease, b.disease, a.holders, b.holders
HAVING count(*) >= 2
