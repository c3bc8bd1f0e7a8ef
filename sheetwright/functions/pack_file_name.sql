-- File name of every pack request row, with the fixed pack name SLA_Reports.
WITH r AS (
  SELECT request_id, product_category,
         CASE WHEN run_date IS NOT NULL AND run_date2 IS NOT NULL AND run_date = run_date2
              THEN 'As_Of_' || strftime(run_date2, '%m%d%Y')
              ELSE coalesce(strftime(run_date, '%m%d%Y') || '-', '') || coalesce(strftime(run_date2, '%m%d%Y'), '')
         END AS label
  FROM export_requests WHERE kind = 'pack'
), s AS (
  SELECT request_id, product_category,
         CASE WHEN label <> '' THEN label || '_' ELSE '' END || 'SLA_Reports_'
         || CASE WHEN coalesce(product_category, '') <> '' THEN replace(product_category, ' ', '_') || '_' ELSE '' END
         || '02052024' AS stem
  FROM r
)
SELECT request_id, product_category, stem, stem || '.xlsx' AS file_name FROM s
