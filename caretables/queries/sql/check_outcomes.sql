-- The verdicts on whatever stands for metrics.
SELECT *, CASE WHEN check_name IN ('day_folders', 'has_rows', 'current_rows') THEN metric > 0
               WHEN check_name = 'history_rows' THEN true
               ELSE metric = 0 END AS passed
FROM metrics
