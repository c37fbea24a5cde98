-- uses: raw_records
SELECT *,
       CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc,
       doc ->> '$.id' AS fhir_id,
       CASE WHEN regexp_full_match(load_date, '\d{4}-\d\d-\d\d') THEN try_cast(load_date AS DATE) END AS load_day,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN fhir_id IS NULL THEN 'no_id'
            WHEN load_day IS NULL THEN 'bad_load_date' END AS reason
FROM raw_records
