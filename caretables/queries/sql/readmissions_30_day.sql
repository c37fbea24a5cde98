-- uses: gold_encounter_fact
WITH stays AS (
    SELECT * FROM gold_encounter_fact
    WHERE encounter_class = 'IMP' AND encounter_status = 'finished' AND patient_id <> ''
        AND encounter_end >= encounter_start
)
SELECT s.encounter_id, s.patient_id, s.encounter_end AS discharged_at, n.encounter_id AS next_encounter_id,
       n.encounter_start AS next_start, coalesce(n.encounter_start <= s.encounter_end + INTERVAL 720 HOUR, false)
           AS readmitted
FROM stays s LEFT JOIN stays n ON n.patient_id = s.patient_id AND n.encounter_start > s.encounter_end
QUALIFY row_number() OVER (PARTITION BY s.encounter_id ORDER BY n.encounter_start, n.encounter_id) = 1
