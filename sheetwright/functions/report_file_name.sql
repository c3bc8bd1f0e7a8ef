-- File name of every single request row whose report code is in the catalog.
WITH r AS (
  SELECT e.request_id, e.product_category, c.report_name,
         CASE WHEN e.run_date IS NOT NULL AND e.run_date2 IS NOT NULL AND e.run_date = e.run_date2
              THEN 'As_Of_' || strftime(e.run_date2, '%m%d%Y')
              ELSE coalesce(strftime(e.run_date, '%m%d%Y') || '-', '') || coalesce(strftime(e.run_date2, '%m%d%Y'), '')
         END AS label
  FROM export_requests e JOIN report_catalog c ON e.report_code = c.report_code
  WHERE e.kind = 'single'
), s AS (
  SELECT request_id, product_category,
         CASE WHEN label <> '' THEN label || '_' ELSE '' END || report_name || '_'
         || CASE WHEN coalesce(product_category, '') <> '' THEN replace(product_category, ' ', '_') || '_' ELSE '' END
         || '02052024' AS stem
  FROM r
)
SELECT request_id, product_category, stem, stem || '.xlsx' AS file_name FROM s
