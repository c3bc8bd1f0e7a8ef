-- Layout record of every sheet of a live valid request.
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
), firsts AS (
  SELECT 'case_rows' AS source_table, request_id, report_code,
         (CASE WHEN case_ref IS NOT NULL AND case_ref <> '' THEN 1 ELSE 0 END
          + CASE WHEN account_no IS NOT NULL AND account_no <> '' THEN 1 ELSE 0 END
          + CASE WHEN customer_name IS NOT NULL AND customer_name <> '' THEN 1 ELSE 0 END
          + CASE WHEN product IS NOT NULL AND product <> '' THEN 1 ELSE 0 END
          + CASE WHEN status IS NOT NULL AND status <> '' THEN 1 ELSE 0 END
          + CASE WHEN opened_on IS NOT NULL THEN 1 ELSE 0 END
          + CASE WHEN due_at IS NOT NULL THEN 1 ELSE 0 END
          + CASE WHEN balance IS NOT NULL THEN 1 ELSE 0 END
          + CASE WHEN days_open IS NOT NULL THEN 1 ELSE 0 END
          + CASE WHEN escalated IS NOT NULL THEN 1 ELSE 0 END) = 1 AS is_message
  FROM case_rows
  QUALIFY row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, case_ref NULLS FIRST,
          account_no NULLS FIRST, customer_name NULLS FIRST, product NULLS FIRST, status NULLS FIRST, opened_on NULLS FIRST,
          due_at NULLS FIRST, balance NULLS FIRST, days_open NULLS FIRST, escalated NULLS FIRST, comments NULLS FIRST) = 1
  UNION ALL
  SELECT 'sla_summary_rows', request_id, report_code,
         (CASE WHEN priority IS NOT NULL AND priority <> '' THEN 1 ELSE 0 END
          + CASE WHEN product IS NOT NULL AND product <> '' THEN 1 ELSE 0 END
          + CASE WHEN n_cases IS NOT NULL THEN 1 ELSE 0 END
          + CASE WHEN n_late IS NOT NULL THEN 1 ELSE 0 END
          + CASE WHEN pct_late IS NOT NULL THEN 1 ELSE 0 END) = 1
  FROM sla_summary_rows
  QUALIFY row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, priority NULLS FIRST,
          product NULLS FIRST, n_cases NULLS FIRST, n_late NULLS FIRST, pct_late NULLS FIRST, note NULLS FIRST) = 1
)
SELECT s.request_id, s.tab_no, s.report_code, coalesce(z.n_rows, 0) AS n_rows,
       CASE s.source_table WHEN 'case_rows' THEN 11 ELSE 6 END AS n_cols,
       'A1:' || CASE s.source_table WHEN 'case_rows' THEN 'K' ELSE 'F' END || (greatest(coalesce(z.n_rows, 0), 1) + 1) AS table_ref,
       'Table' || s.tab_no AS table_name, 'TableStyleMedium17' AS table_style, 1 AS frozen_rows,
       s.tab_no = 1 AS is_active, coalesce(f.is_message, false) AS is_message
FROM sheets s LEFT JOIN sizes z USING (source_table, request_id, report_code)
LEFT JOIN firsts f USING (source_table, request_id, report_code)
