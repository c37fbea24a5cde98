-- uses: raw_records=ingested_records, gold_patient_summary
SELECT * FROM gold_patient_summary
