-- uses: bronze_rows, silver_rows, table_metrics, gold_layer_run
SELECT * FROM table_metrics
UNION ALL SELECT 'RAW', resource, 'day_folders', count(DISTINCT load_day) FROM screened_records GROUP BY resource
UNION ALL SELECT 'GOLD', table_name, 'has_rows', row_count FROM gold_layer_run
UNION ALL SELECT 'META', 'run_log', 'has_rows', count(*) FROM run_log
UNION ALL SELECT 'META', 'run_log', 'error_events', count(*) FROM run_log WHERE status = 'ERROR'
