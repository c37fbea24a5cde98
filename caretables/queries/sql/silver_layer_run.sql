-- uses: bronze_layer_run
SELECT resource, load_date, inserted AS new_ids, updated AS changed_ids, inserted + updated AS new_versions,
       total_rows AS current_rows,
       (sum(inserted + updated) OVER (PARTITION BY resource ORDER BY load_date))::BIGINT AS total_rows
FROM bronze_layer_run
