-- uses: gold_condition_fact
WITH firsts AS (
    SELECT [condition_code_system, condition_code] AS code,
           date_trunc('month', min(onset_datetime))::DATE AS first_month
    FROM gold_condition_fact WHERE patient_id <> '' AND condition_code IS NOT NULL AND onset_datetime IS NOT NULL
    GROUP BY code, patient_id
), months AS (
    SELECT code, unnest(generate_series(min(first_month), max(first_month), INTERVAL 1 MONTH))::DATE AS onset_month
    FROM firsts GROUP BY code
)
SELECT m.code[1] AS condition_code_system, m.code[2] AS condition_code, onset_month,
       count(*) FILTER (first_month = onset_month) AS new_patients, count(*) AS cumulative_patients,
       count(*) FILTER (first_month > onset_month - INTERVAL 12 MONTH) AS last_12_months
FROM months m JOIN firsts f ON f.code IS NOT DISTINCT FROM m.code AND first_month <= onset_month
GROUP BY ALL
