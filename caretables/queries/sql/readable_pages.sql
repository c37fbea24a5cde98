SELECT *,
       CASE WHEN json_valid(bundle_json) THEN CASE WHEN json_type(bundle_json) = 'OBJECT'
           THEN bundle_json::JSON END END AS body,
       coalesce(json_extract(body, '$.entry[*]'), []) AS entry_list,
       extraction_timestamp < max(extraction_timestamp) OVER (PARTITION BY resource_type, load_date) AS superseded,
       fetch_id = max(fetch_id) OVER (PARTITION BY resource_type, load_date, extraction_timestamp, api_url_or_params)
           AS is_last_landing
FROM bundle_pages
