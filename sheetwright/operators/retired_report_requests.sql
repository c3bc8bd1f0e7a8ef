-- Live single requests for catalog reports retired before the submission day.
WITH live AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
           ORDER BY submitted_at DESC, received_at DESC, kind DESC NULLS LAST, report_code DESC NULLS LAST,
                    run_date DESC NULLS LAST, run_date2 DESC NULLS LAST, product_category DESC NULLS LAST,
                    requested_by DESC NULLS LAST) AS rn
    FROM export_requests) WHERE rn = 1
)
SELECT l.request_id, l.report_code, c.retired_on, l.submitted_at
FROM live l JOIN report_catalog c ON l.report_code = c.report_code
WHERE l.kind = 'single' AND c.retired_on IS NOT NULL AND c.retired_on < CAST(l.submitted_at AS DATE)
