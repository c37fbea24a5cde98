-- uses: loaded_records
-- The fields of all four resources side by side, and each record's place from its id's newest.
SELECT *,
       doc ->> '$.gender' AS gender,
       doc ->> '$.birthDate' AS birth_date,
       CASE WHEN lower(doc ->> '$.active') IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(doc ->> '$.active') IN ('false', 'f', 'no', 'n', '0') THEN false END AS active,
       doc ->> '$.name[0].family' AS family_name,
       doc ->> '$.name[0].given' AS given_names,
       doc ->> '$.communication[0].language.coding[0].code' AS language,
       doc ->> '$.status' AS status,
       doc ->> '$.class.code' AS class_code,
       doc ->> '$.subject.reference' AS patient_ref,
       doc ->> '$.encounter.reference' AS encounter_ref,
       doc ->> '$.period.start' AS period_start,
       doc ->> '$.period.end' AS period_end,
       doc ->> '$.type[0].coding[0].display' AS type_display,
       doc ->> '$.code.coding[0].system' AS code_system,
       doc ->> '$.code.coding[0].code' AS code_value,
       doc ->> '$.code.coding[0].display' AS code_display,
       doc ->> '$.effectiveDateTime' AS effective_dt,
       try_cast(regexp_extract(doc ->> '$.valueQuantity.value', '^[\s\d.eE+-]*$') AS DOUBLE) AS value_quantity,
       doc ->> '$.valueQuantity.unit' AS value_unit,
       doc ->> '$.valueString' AS value_string,
       doc ->> '$.clinicalStatus.coding[0].code' AS clinical_status,
       doc ->> '$.verificationStatus.coding[0].code' AS verification_status,
       doc ->> '$.onsetDateTime' AS onset_datetime,
       doc ->> '$.recordedDate' AS recorded_date,
       regexp_extract(patient_ref, 'Patient/(.*)', 1, 's') AS patient_id,
       regexp_extract(encounter_ref, 'Encounter/(.*)', 1, 's') AS encounter_id,
       row_number() OVER (PARTITION BY resource, fhir_id
                          ORDER BY extraction_timestamp DESC NULLS LAST, load_date DESC, row_hash DESC,
                                   api_url_or_params DESC, resource_type DESC) AS age_rank
FROM loaded_records
