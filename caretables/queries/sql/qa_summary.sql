-- uses: qa_validation
SELECT layer, count(*) FILTER (q.passed) AS passed, count(*) FILTER (NOT q.passed) AS failed, count(*) AS total,
       coalesce(list_sort(list(concat_ws(' ', subject, check_name, metric)) FILTER (NOT q.passed)), []) AS failed_checks
FROM qa_validation q
GROUP BY ROLLUP (layer)
