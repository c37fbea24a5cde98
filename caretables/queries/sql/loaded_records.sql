-- uses: accepted_records
SELECT * FROM accepted_records
