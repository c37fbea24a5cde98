-- uses: raw_records=ingested_records, loaded_records=records_in_date_range, gold_encounter_fact
SELECT * FROM gold_encounter_fact
