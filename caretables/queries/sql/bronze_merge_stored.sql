-- uses: inherited_bronze, flat_records
WITH offered AS (
    SELECT fhir_id, status, class_code, patient_ref, period_start, period_end, type_display,
           raw_json, extraction_timestamp, api_url_or_params, load_date, resource_type, row_hash
    FROM flat_records WHERE resource = 'Encounter' AND age_rank = 1
)
SELECT *, 'inserted' AS action FROM offered ANTI JOIN inherited_bronze USING (fhir_id)
UNION ALL SELECT o.*, 'updated' FROM offered o JOIN inherited_bronze t ON t.fhir_id = o.fhir_id
    AND t.row_hash <> o.row_hash
UNION ALL SELECT * EXCLUDE (resource), 'unchanged' FROM inherited_bronze SEMI JOIN offered USING (fhir_id, row_hash)
UNION ALL SELECT * EXCLUDE (resource), 'absent' FROM inherited_bronze ANTI JOIN offered USING (fhir_id)
