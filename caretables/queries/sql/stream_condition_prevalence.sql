-- uses: gold_condition_prevalence
SELECT * FROM gold_condition_prevalence
