-- Live valid requests with the catalog report name (null for packs).
WITH live AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
           ORDER BY submitted_at DESC, received_at DESC, kind DESC NULLS LAST, report_code DESC NULLS LAST,
                    run_date DESC NULLS LAST, run_date2 DESC NULLS LAST, product_category DESC NULLS LAST,
                    requested_by DESC NULLS LAST) AS rn
    FROM export_requests) WHERE rn = 1
)
SELECT l.request_id, l.kind, l.report_code,
       CASE WHEN l.kind = 'single' THEN c.report_name END AS report_name,
       l.run_date, l.run_date2, l.product_category, l.requested_by, l.submitted_at
FROM live l LEFT JOIN report_catalog c ON l.kind = 'single' AND l.report_code = c.report_code
WHERE l.kind = 'pack' OR (l.kind = 'single' AND c.report_code IS NOT NULL)
