-- uses: stream_raw_ingestion
SELECT * FROM stream_raw_ingestion
WHERE fetch_id IN (SELECT fetch_id FROM readable_pages WHERE is_last_landing AND NOT superseded)
