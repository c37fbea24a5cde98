-- uses: silver_rows
SELECT * FROM silver_rows
WHERE scd_start_date <= TIMESTAMP '2024-05-26 06:00:00'
    AND coalesce(scd_end_date > TIMESTAMP '2024-05-26 06:00:00', true)
