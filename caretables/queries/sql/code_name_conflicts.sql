-- uses: silver_rows
WITH coded AS (
    SELECT *, count(code_display) OVER (PARTITION BY resource, code_system, code_value, code_display) AS uses
    FROM silver_rows WHERE scd_is_current AND resource IN ('Observation', 'Condition') AND code_value IS NOT NULL
), chosen AS (
    SELECT *, first(code_display) OVER (PARTITION BY resource, code_system, code_value ORDER BY uses DESC, code_display)
                  AS preferred_name
    FROM coded
)
SELECT resource, code_system, code_value, count(DISTINCT code_display) AS names, count(*) AS facts, preferred_name,
       count(*) FILTER (code_display <> preferred_name) AS other_name_facts
FROM chosen
GROUP BY ALL
HAVING count(DISTINCT code_display) > 1
