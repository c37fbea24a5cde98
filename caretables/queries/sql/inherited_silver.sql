SELECT 'Patient' AS resource,
       * REPLACE (make_timestamp(epoch_us(extraction_timestamp)) AS extraction_timestamp,
                  make_timestamp(epoch_us(scd_start_date)) AS scd_start_date,
                  make_timestamp(epoch_us(scd_end_date)) AS scd_end_date)
FROM prior_silver_patient
