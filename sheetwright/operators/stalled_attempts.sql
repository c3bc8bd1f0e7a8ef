-- Attempts with no end time, and whether a higher attempt_no of the request exists.
WITH a AS (
  SELECT attempt_id, any_value(request_id) AS request_id, any_value(attempt_no) AS attempt_no,
         any_value(worker) AS worker, any_value(started_at) AS started_at, any_value(ended_at) AS ended_at,
         lower(any_value(status)) AS status
  FROM export_attempts GROUP BY attempt_id
)
SELECT a.attempt_id, a.request_id, a.attempt_no, a.worker, a.started_at,
       (SELECT max(b.attempt_no) FROM a b WHERE b.request_id = a.request_id) > a.attempt_no AS superseded
FROM a WHERE a.ended_at IS NULL
