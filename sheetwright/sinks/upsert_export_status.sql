-- Per-request status from the whole attempt log, each attempt_id counted once.
WITH a AS (
  SELECT DISTINCT attempt_id, request_id, attempt_no, started_at, ended_at, lower(status) AS status
  FROM export_attempts
), r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt_no DESC, started_at DESC, attempt_id DESC) AS rn
  FROM a
), c AS (
  SELECT request_id, count(*) AS n_attempts, bool_or(coalesce(status = 'ok', false)) AS ever_ok
  FROM a GROUP BY request_id
)
SELECT r.request_id, c.n_attempts, r.attempt_id AS last_attempt_id, r.attempt_no AS last_attempt_no,
       r.status AS last_status, r.started_at AS last_started_at, r.ended_at AS last_ended_at, c.ever_ok
FROM r JOIN c ON r.request_id = c.request_id
WHERE r.rn = 1
