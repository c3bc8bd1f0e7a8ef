-- Text cells longer than 32,767 UTF-16 code units.
WITH n_case_rows AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, case_ref NULLS FIRST, account_no NULLS FIRST, customer_name NULLS FIRST, product NULLS FIRST, status NULLS FIRST, opened_on NULLS FIRST, due_at NULLS FIRST, balance NULLS FIRST, days_open NULLS FIRST, escalated NULLS FIRST, comments NULLS FIRST) AS INTEGER) AS row_no FROM case_rows), n_sla_summary_rows AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, priority NULLS FIRST, product NULLS FIRST, n_cases NULLS FIRST, n_late NULLS FIRST, pct_late NULLS FIRST, note NULLS FIRST) AS INTEGER) AS row_no FROM sla_summary_rows)
SELECT 'case_rows' AS source, request_id, report_code, row_no, 1 AS col_no, CAST((length(case_ref) + length(regexp_replace(case_ref, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS length_utf16 FROM n_case_rows WHERE (length(case_ref) + length(regexp_replace(case_ref, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 32767
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 2 AS col_no, CAST((length(account_no) + length(regexp_replace(account_no, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS length_utf16 FROM n_case_rows WHERE (length(account_no) + length(regexp_replace(account_no, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 32767
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 3 AS col_no, CAST((length(customer_name) + length(regexp_replace(customer_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS length_utf16 FROM n_case_rows WHERE (length(customer_name) + length(regexp_replace(customer_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 32767
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 4 AS col_no, CAST((length(product) + length(regexp_replace(product, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS length_utf16 FROM n_case_rows WHERE (length(product) + length(regexp_replace(product, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 32767
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 5 AS col_no, CAST((length(status) + length(regexp_replace(status, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS length_utf16 FROM n_case_rows WHERE (length(status) + length(regexp_replace(status, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 32767
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 11 AS col_no, CAST((length(comments) + length(regexp_replace(comments, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS length_utf16 FROM n_case_rows WHERE (length(comments) + length(regexp_replace(comments, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 32767
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, row_no, 1 AS col_no, CAST((length(priority) + length(regexp_replace(priority, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS length_utf16 FROM n_sla_summary_rows WHERE (length(priority) + length(regexp_replace(priority, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 32767
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, row_no, 2 AS col_no, CAST((length(product) + length(regexp_replace(product, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS length_utf16 FROM n_sla_summary_rows WHERE (length(product) + length(regexp_replace(product, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 32767
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, row_no, 6 AS col_no, CAST((length(note) + length(regexp_replace(note, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS length_utf16 FROM n_sla_summary_rows WHERE (length(note) + length(regexp_replace(note, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 32767
