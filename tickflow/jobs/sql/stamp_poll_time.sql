-- Each poll's UTC time cut to whole seconds, written yyyy-MM-ddTHH:mm:ssZ.
SELECT poll_id, strftime(timezone('UTC', poll_ts), '%Y-%m-%dT%H:%M:%SZ') AS timestamp_utc FROM polls
