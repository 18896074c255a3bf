-- The record stream, every row once.
SELECT partition_key, data, arrival_ts FROM tick_stream
