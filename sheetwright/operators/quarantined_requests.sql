-- Live single requests with a missing or unknown report code.
WITH live AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
           ORDER BY submitted_at DESC, received_at DESC, kind DESC NULLS LAST, report_code DESC NULLS LAST,
                    run_date DESC NULLS LAST, run_date2 DESC NULLS LAST, product_category DESC NULLS LAST,
                    requested_by DESC NULLS LAST) AS rn
    FROM export_requests) WHERE rn = 1
)
SELECT l.request_id, l.report_code,
       CASE WHEN l.report_code IS NULL THEN 'missing_report' ELSE 'unknown_report' END AS reason,
       l.submitted_at
FROM live l
WHERE l.kind = 'single'
  AND (l.report_code IS NULL OR l.report_code NOT IN (SELECT report_code FROM report_catalog))
