-- uses: flat_records
-- For every run day, each id's newest record loaded so far, and what the merge does with it.
WITH offered AS (
    SELECT days.run_day, r.*
    FROM (SELECT DISTINCT resource, load_date AS run_day FROM flat_records) days
    JOIN flat_records r ON r.resource = days.resource AND r.load_date <= days.run_day
    QUALIFY age_rank = min(age_rank) OVER (PARTITION BY r.resource, fhir_id, run_day)
)
SELECT *, CASE lag(row_hash) OVER (PARTITION BY resource, fhir_id ORDER BY run_day) = row_hash
               WHEN true THEN 'unchanged' WHEN false THEN 'updated' ELSE 'inserted' END AS action
FROM offered
