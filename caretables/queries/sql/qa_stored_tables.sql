-- uses: bronze_rows=inherited_bronze, silver_rows=inherited_silver, metrics=table_metrics, check_outcomes
SELECT * FROM check_outcomes
