-- uses: readable_pages
WITH listed AS (
    SELECT *, unnest([coalesce(entry ->> '$.resource', entry::VARCHAR) FOR entry IN entry_list]) AS raw_json,
           generate_subscripts(entry_list, 1)::INT AS entry_number
    FROM readable_pages
    WHERE resource_type IN ('Patient', 'Encounter', 'Observation', 'Condition')
)
SELECT fetch_id, entry_number, try_cast(raw_json AS JSON) ->> '$.id' AS fhir_id, raw_json,
       coalesce(body ->> '$.id', '') AS bundle_id, page_number, extraction_timestamp, api_url_or_params, load_date,
       resource_type
FROM listed
