-- uses: screened_records
-- Every text of a raw record that is read as a time somewhere.
SELECT DISTINCT unnest([extraction_timestamp, doc ->> '$.meta.lastUpdated', doc ->> '$.period.start',
                        doc ->> '$.period.end', doc ->> '$.effectiveDateTime', doc ->> '$.onsetDateTime']) AS text
FROM screened_records
