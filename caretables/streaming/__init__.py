"""Structured Streaming jobs that incrementally update lake tables as files land.

Each job takes a stream and returns a configured ``DataStreamWriter``: start it with any trigger, or
pass it to ``runner.run_available_now``.

Records can arrive days late and must not be dropped, so a watermark could never evict state. A state
store would also send all rows of a hot key to one task. The jobs therefore keep their state in narrow
lake tables. Each micro-batch is reduced and materialized first, so that Spark knows its size and can
broadcast its keys. The job then reads only the relevant date partitions of a state table, or scans it
for those keys, and appends its results.
"""
