-- Requests whose live version was submitted after their last ok export started.
WITH live AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
           ORDER BY submitted_at DESC, received_at DESC, kind DESC NULLS LAST, report_code DESC NULLS LAST,
                    run_date DESC NULLS LAST, run_date2 DESC NULLS LAST, product_category DESC NULLS LAST,
                    requested_by DESC NULLS LAST) AS rn
    FROM export_requests) WHERE rn = 1
), a AS (
  SELECT attempt_id, any_value(request_id) AS request_id, any_value(attempt_no) AS attempt_no,
         any_value(worker) AS worker, any_value(started_at) AS started_at, any_value(ended_at) AS ended_at,
         lower(any_value(status)) AS status
  FROM export_attempts GROUP BY attempt_id
), ok AS (
  SELECT request_id, max(started_at) AS last_ok_started_at FROM a WHERE status = 'ok' GROUP BY request_id
)
SELECT l.request_id, l.submitted_at AS live_submitted_at, ok.last_ok_started_at
FROM live l JOIN ok ON l.request_id = ok.request_id
WHERE l.submitted_at > ok.last_ok_started_at
