-- uses: record_time_texts=time_texts
SELECT text FROM record_time_texts UNION SELECT deleted_at FROM deletion_notices
