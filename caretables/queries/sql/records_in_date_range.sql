-- uses: accepted_records
SELECT * FROM accepted_records WHERE last_updated::DATE BETWEEN DATE '2024-05-30' AND DATE '2024-05-31'
