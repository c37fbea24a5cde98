-- uses: daily_merges
SELECT * FROM daily_merges
WHERE action <> 'unchanged'
QUALIFY run_day = max(run_day) OVER (PARTITION BY resource, fhir_id)
