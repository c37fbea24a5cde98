-- uses: inherited_silver
WITH chained AS (
    SELECT *, lag(coalesce(scd_end_date, 'infinity'))
               OVER (PARTITION BY fhir_id ORDER BY scd_start_date, scd_end_date NULLS LAST)
                  AS end_before
    FROM inherited_silver
), figures AS (
    SELECT fhir_id, count(*) FILTER (scd_is_current) AS current_rows,
           count(*) - count(DISTINCT scd_version) AS repeated_versions,
           len(range(1, max(scd_version) + 1)) - len(list_intersect(range(1, max(scd_version) + 1), list(scd_version)))
               AS missing_versions,
           count(*) FILTER (scd_version < 1) AS bad_versions,
           count(*) FILTER (end_before < scd_start_date) AS time_gaps,
           count(*) FILTER (end_before > scd_start_date) AS time_overlaps
    FROM chained
    GROUP BY fhir_id
)
SELECT * FROM figures
WHERE current_rows <> 1 OR repeated_versions + missing_versions + bad_versions + time_gaps + time_overlaps > 0
