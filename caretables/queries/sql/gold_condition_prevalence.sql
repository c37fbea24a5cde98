-- uses: gold_condition_fact
SELECT condition_code, condition_name, condition_code_system, count(*) AS total_cases,
       count(DISTINCT patient_id) AS unique_patients, count(*) FILTER (clinical_status = 'active') AS active_cases,
       min(onset_datetime) AS earliest_onset, max(onset_datetime) AS latest_onset
FROM gold_condition_fact
GROUP BY ALL
