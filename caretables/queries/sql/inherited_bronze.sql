SELECT 'Encounter' AS resource, * REPLACE (make_timestamp(epoch_us(extraction_timestamp)) AS extraction_timestamp)
FROM prior_bronze_encounter
