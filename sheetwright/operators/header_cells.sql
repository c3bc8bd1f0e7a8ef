-- Header row of every report: exported column names in order.
SELECT 'case_rows' AS source, request_id, report_code, CAST(unnest(range(1, 12)) AS INTEGER) AS col_no, unnest(['case_ref', 'account_no', 'customer_name', 'product', 'status', 'opened_on', 'due_at', 'balance', 'days_open', 'escalated', 'comments']) AS header FROM (SELECT DISTINCT request_id, report_code FROM case_rows) r
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, CAST(unnest(range(1, 7)) AS INTEGER) AS col_no, unnest(['priority', 'product', 'n_cases', 'n_late', 'pct_late', 'note']) AS header FROM (SELECT DISTINCT request_id, report_code FROM sla_summary_rows) r
