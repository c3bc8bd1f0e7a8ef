-- Position of every report row in export order (row_seq, then each exported column, nulls first).
SELECT 'case_rows' AS source, request_id, report_code, row_no, row_seq FROM (SELECT *, CAST(row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, case_ref NULLS FIRST, account_no NULLS FIRST, customer_name NULLS FIRST, product NULLS FIRST, status NULLS FIRST, opened_on NULLS FIRST, due_at NULLS FIRST, balance NULLS FIRST, days_open NULLS FIRST, escalated NULLS FIRST, comments NULLS FIRST) AS INTEGER) AS row_no FROM case_rows) t
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, row_no, row_seq FROM (SELECT *, CAST(row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, priority NULLS FIRST, product NULLS FIRST, n_cases NULLS FIRST, n_late NULLS FIRST, pct_late NULLS FIRST, note NULLS FIRST) AS INTEGER) AS row_no FROM sla_summary_rows) t
