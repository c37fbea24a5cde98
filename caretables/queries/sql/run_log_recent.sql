-- uses: log_events
SELECT (row_number() OVER (ORDER BY log_ts DESC, resource, layer, status, records_count NULLS LAST,
           message NULLS LAST))::INT
           AS place, *
FROM log_events
QUALIFY place <= 20
