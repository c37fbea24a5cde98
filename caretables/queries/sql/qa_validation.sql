-- uses: metrics=lake_metrics, check_outcomes
SELECT * FROM check_outcomes
