-- Sheet of each single report: the first 31 UTF-16 code units of the file stem.
WITH r AS (
  SELECT e.request_id, c.report_name, e.product_category,
         CASE WHEN e.run_date IS NOT NULL AND e.run_date2 IS NOT NULL AND e.run_date = e.run_date2
              THEN 'As_Of_' || strftime(e.run_date2, '%m%d%Y')
              ELSE coalesce(strftime(e.run_date, '%m%d%Y') || '-', '') || coalesce(strftime(e.run_date2, '%m%d%Y'), '')
         END AS label
  FROM export_requests e JOIN report_catalog c ON e.report_code = c.report_code
  WHERE e.kind = 'single'
), s AS (
  SELECT request_id,
         CASE WHEN label <> '' THEN label || '_' ELSE '' END || report_name || '_'
         || CASE WHEN coalesce(product_category, '') <> '' THEN replace(product_category, ' ', '_') || '_' ELSE '' END
         || '02052024' AS stem
  FROM r
)
SELECT request_id, stem,
       substr(stem, 1, (SELECT max(k) FROM range(0, 32) t(k)
                        WHERE length(substr(stem, 1, k))
                              + length(regexp_replace(substr(stem, 1, k), '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 31)) AS sheet_name
FROM s
