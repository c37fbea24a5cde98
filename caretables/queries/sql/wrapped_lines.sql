SELECT upper(resource_folder[1]) || resource_folder[2:] AS resource, line_text AS raw_json,
       '2024-06-01T06:00:00' AS extraction_timestamp, 'https://records.example/r4' AS api_url_or_params,
       '2024-06-01' AS load_date, resource AS resource_type
FROM bare_lines
WHERE resource_folder IN ('patient', 'encounter', 'observation', 'condition')
