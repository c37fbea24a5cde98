-- uses: silver_encounter, gold_observation_fact
WITH RECURSIVE named AS (
    SELECT fhir_id, regexp_extract(raw_json ->> '$.partOf.reference', 'Encounter/(.*)', 1, 's') AS target
    FROM silver_encounter WHERE scd_is_current
), nodes AS (
    SELECT fhir_id, CASE WHEN target <> fhir_id AND target IN (SELECT fhir_id FROM named) THEN target END AS parent
    FROM named
), lineage (fhir_id, line) AS (
    SELECT fhir_id, [fhir_id] FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.fhir_id, list_append(line, n.fhir_id) FROM lineage l JOIN nodes n ON n.parent = l.fhir_id
), subtrees AS (
    SELECT ancestor AS fhir_id, count(DISTINCT member) AS subtree_encounters,
           count(observation_id) AS subtree_observations
    FROM (SELECT fhir_id AS member, unnest(line) AS ancestor FROM lineage)
    LEFT JOIN gold_observation_fact ON encounter_id = member
    GROUP BY ancestor
)
SELECT fhir_id AS encounter_id, line[1] AS root_id, (len(line) - 1)::INT AS depth, subtree_encounters,
       subtree_observations
FROM nodes LEFT JOIN lineage USING (fhir_id) LEFT JOIN subtrees USING (fhir_id)
