-- uses: silver_patient
SELECT * FROM silver_patient
