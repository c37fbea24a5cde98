-- uses: gold_condition_prevalence
SELECT (row_number() OVER (ORDER BY total_cases DESC, condition_code NULLS LAST, condition_name NULLS LAST,
                                    condition_code_system NULLS LAST))::INT AS place,
       condition_name, total_cases, unique_patients, active_cases
FROM gold_condition_prevalence
QUALIFY place <= 10
