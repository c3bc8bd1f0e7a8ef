-- Sheets of live valid requests with no rows in their source table.
WITH live AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
           ORDER BY submitted_at DESC, received_at DESC, kind DESC NULLS LAST, report_code DESC NULLS LAST,
                    run_date DESC NULLS LAST, run_date2 DESC NULLS LAST, product_category DESC NULLS LAST,
                    requested_by DESC NULLS LAST) AS rn
    FROM export_requests) WHERE rn = 1
), valid AS (
  SELECT l.*, c.report_name, c.source_table,
         CASE WHEN l.run_date IS NOT NULL AND l.run_date2 IS NOT NULL AND l.run_date = l.run_date2
              THEN 'As_Of_' || strftime(l.run_date2, '%m%d%Y')
              ELSE coalesce(strftime(l.run_date, '%m%d%Y') || '-', '') || coalesce(strftime(l.run_date2, '%m%d%Y'), '')
         END AS label
  FROM live l LEFT JOIN report_catalog c ON l.kind = 'single' AND l.report_code = c.report_code
  WHERE l.kind = 'pack' OR (l.kind = 'single' AND c.report_code IS NOT NULL)
), named AS (
  SELECT *, CASE WHEN label <> '' THEN label || '_' ELSE '' END
            || CASE WHEN kind = 'pack' THEN 'SLA_Reports' ELSE report_name END || '_'
            || CASE WHEN coalesce(product_category, '') <> '' THEN replace(product_category, ' ', '_') || '_' ELSE '' END
            || '02052024' AS stem
  FROM valid
), planned AS (
  SELECT *, stem || '.xlsx' AS file_name,
         regexp_replace(stem || '.xlsx', '[<>:"/\\|?*\x00-\x1F]', '_', 'g') AS safe_name
  FROM named
), sheets AS (
  SELECT request_id, 1 AS tab_no, report_code, source_table FROM planned WHERE kind = 'single'
  UNION ALL
  SELECT p.request_id, CAST(row_number() OVER (PARTITION BY p.request_id ORDER BY c.pack_position, c.report_code) AS INTEGER),
         c.report_code, c.source_table
  FROM planned p JOIN report_catalog c ON p.kind = 'pack' AND c.pack_position IS NOT NULL
), sizes AS (
  SELECT 'case_rows' AS source_table, request_id, report_code, count(*) AS n_rows FROM case_rows GROUP BY 2, 3
  UNION ALL
  SELECT 'sla_summary_rows', request_id, report_code, count(*) FROM sla_summary_rows GROUP BY 2, 3
)
SELECT s.request_id, s.tab_no, s.report_code, s.source_table
FROM sheets s ANTI JOIN sizes z ON s.source_table = z.source_table AND s.request_id = z.request_id AND s.report_code = z.report_code
