SELECT * REPLACE (make_timestamp(epoch_us(log_ts)) AS log_ts) FROM run_log
