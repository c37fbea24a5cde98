-- uses: silver_patient
WITH named AS (
    SELECT fhir_id, birth_date, lower(trim(raw_json ->> '$.name[0].given[0]', ' ')) AS given,
           regexp_extract_all(lower(family_name), '(?s).') AS letters
    FROM silver_patient
    WHERE scd_is_current AND family_name <> '' AND given <> ''
), pairs AS (
    SELECT a.fhir_id AS patient_id_a, b.fhir_id AS patient_id_b, a.birth_date AS date_of_birth,
           a.letters AS letters_a, b.letters AS letters_b, list_distinct(a.letters || b.letters) AS alphabet
    FROM named a
    JOIN named b ON a.birth_date = b.birth_date AND a.given = b.given AND a.fhir_id < b.fhir_id
)
-- DuckDB counts edits in bytes, so each pair is first spelled in an alphabet of single bytes.
SELECT patient_id_a, patient_id_b, date_of_birth,
       levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
                   array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], ''))::INT
                       AS name_distance
FROM pairs
WHERE name_distance <= 2
