-- Per submitted day: rows, rows over an hour late, largest lag in whole seconds.
SELECT CAST(submitted_at AS DATE) AS day, count(*) AS n_rows,
       sum(CASE WHEN epoch_us(received_at) - epoch_us(submitted_at) > 3600000000 THEN 1 ELSE 0 END) AS n_late,
       max(floor((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000.0))::BIGINT AS max_lag_seconds
FROM export_requests GROUP BY 1
