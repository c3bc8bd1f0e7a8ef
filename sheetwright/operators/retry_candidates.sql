-- Requests whose latest attempt failed in a retryable way and that never succeeded.
WITH a AS (
  SELECT attempt_id, any_value(request_id) AS request_id, any_value(attempt_no) AS attempt_no,
         any_value(worker) AS worker, any_value(started_at) AS started_at, any_value(ended_at) AS ended_at,
         lower(any_value(status)) AS status
  FROM export_attempts GROUP BY attempt_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt_no DESC, started_at DESC, attempt_id DESC) AS rn,
         count(*) OVER (PARTITION BY request_id) AS n_attempts,
         max(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) OVER (PARTITION BY request_id) AS ever_ok
  FROM a
)
SELECT request_id, attempt_no AS last_attempt_no, status AS last_status, n_attempts
FROM ranked WHERE rn = 1 AND ever_ok = 0 AND (status IS NULL OR status IN ('write_error', 'locked'))
