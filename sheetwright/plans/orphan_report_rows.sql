-- Reports whose request_id appears in no request row.
SELECT * FROM (
  SELECT 'case_rows' AS source, request_id, report_code, count(*) AS n_rows FROM case_rows GROUP BY 2, 3
  UNION ALL
  SELECT 'sla_summary_rows', request_id, report_code, count(*) FROM sla_summary_rows GROUP BY 2, 3
) r WHERE request_id NOT IN (SELECT request_id FROM export_requests)
