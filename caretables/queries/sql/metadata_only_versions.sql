-- uses: silver_rows, json_values
WITH contents AS (
    SELECT row_hash,
           list([fullkey, json_type, if(json_type = 'number', atom::DOUBLE::VARCHAR, atom::VARCHAR)] ORDER BY fullkey)
               AS content
    FROM json_values WHERE NOT regexp_matches(fullkey, '^\$\.meta($|[.\[])')
    GROUP BY row_hash
), versions AS (
    SELECT resource, fhir_id, scd_version, load_date, content,
           CASE resource
               WHEN 'Patient' THEN json_array(gender, birth_date, active, family_name, given_names, language)
               WHEN 'Encounter' THEN json_array(status, class_code, patient_ref, period_start, period_end, type_display)
               WHEN 'Observation' THEN json_array(status, code_system, code_value, code_display, patient_ref,
                   encounter_ref,
                                                  effective_dt, value_quantity, value_unit, value_string)
               ELSE json_array(clinical_status, verification_status, code_system, code_value, code_display, patient_ref,
                               encounter_ref, onset_datetime, recorded_date)
           END AS fields
    FROM silver_rows JOIN contents USING (row_hash)
)
SELECT b.resource, b.load_date, count(*) AS revisions,
       count(*) FILTER (a.content IS NOT DISTINCT FROM b.content) AS metadata_only,
       count(*) FILTER (a.content IS DISTINCT FROM b.content AND a.fields <> b.fields) AS field_changes,
       count(*) FILTER (a.content IS DISTINCT FROM b.content AND a.fields = b.fields) AS other_changes
FROM versions a JOIN versions b ON a.resource = b.resource AND a.fhir_id = b.fhir_id
    AND a.scd_version + 1 = b.scd_version
GROUP BY ALL
