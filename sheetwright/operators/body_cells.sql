-- One typed cell per report row and exported column.
WITH n_case_rows AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, case_ref NULLS FIRST, account_no NULLS FIRST, customer_name NULLS FIRST, product NULLS FIRST, status NULLS FIRST, opened_on NULLS FIRST, due_at NULLS FIRST, balance NULLS FIRST, days_open NULLS FIRST, escalated NULLS FIRST, comments NULLS FIRST) AS INTEGER) AS row_no FROM case_rows), n_sla_summary_rows AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, priority NULLS FIRST, product NULLS FIRST, n_cases NULLS FIRST, n_late NULLS FIRST, pct_late NULLS FIRST, note NULLS FIRST) AS INTEGER) AS row_no FROM sla_summary_rows)
SELECT 'case_rows' AS source, request_id, report_code, row_no, 1 AS col_no, CASE WHEN case_ref IS NULL OR case_ref = '' THEN 'blank' ELSE 'text' END AS kind, CAST(NULL AS DOUBLE) AS num, CASE WHEN (CASE WHEN case_ref IS NULL OR case_ref = '' THEN 'blank' ELSE 'text' END) = 'text' THEN CASE WHEN (length(case_ref) + length(regexp_replace(case_ref, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN case_ref ELSE substr(case_ref, 1, 32767 - length(regexp_replace(substr(case_ref, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END END AS text FROM n_case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 2 AS col_no, CASE WHEN account_no IS NULL OR account_no = '' THEN 'blank' ELSE 'text' END AS kind, CAST(NULL AS DOUBLE) AS num, CASE WHEN (CASE WHEN account_no IS NULL OR account_no = '' THEN 'blank' ELSE 'text' END) = 'text' THEN CASE WHEN (length(account_no) + length(regexp_replace(account_no, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN account_no ELSE substr(account_no, 1, 32767 - length(regexp_replace(substr(account_no, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END END AS text FROM n_case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 3 AS col_no, CASE WHEN customer_name IS NULL OR customer_name = '' THEN 'blank' ELSE 'text' END AS kind, CAST(NULL AS DOUBLE) AS num, CASE WHEN (CASE WHEN customer_name IS NULL OR customer_name = '' THEN 'blank' ELSE 'text' END) = 'text' THEN CASE WHEN (length(customer_name) + length(regexp_replace(customer_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN customer_name ELSE substr(customer_name, 1, 32767 - length(regexp_replace(substr(customer_name, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END END AS text FROM n_case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 4 AS col_no, CASE WHEN product IS NULL OR product = '' THEN 'blank' ELSE 'text' END AS kind, CAST(NULL AS DOUBLE) AS num, CASE WHEN (CASE WHEN product IS NULL OR product = '' THEN 'blank' ELSE 'text' END) = 'text' THEN CASE WHEN (length(product) + length(regexp_replace(product, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN product ELSE substr(product, 1, 32767 - length(regexp_replace(substr(product, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END END AS text FROM n_case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 5 AS col_no, CASE WHEN status IS NULL OR status = '' THEN 'blank' ELSE 'text' END AS kind, CAST(NULL AS DOUBLE) AS num, CASE WHEN (CASE WHEN status IS NULL OR status = '' THEN 'blank' ELSE 'text' END) = 'text' THEN CASE WHEN (length(status) + length(regexp_replace(status, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN status ELSE substr(status, 1, 32767 - length(regexp_replace(substr(status, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END END AS text FROM n_case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 6 AS col_no, CASE WHEN opened_on IS NULL THEN 'blank' WHEN opened_on < DATE '1900-03-01' THEN 'text' ELSE 'date' END AS kind, CASE WHEN (CASE WHEN opened_on IS NULL THEN 'blank' WHEN opened_on < DATE '1900-03-01' THEN 'text' ELSE 'date' END) = 'date' THEN CAST(date_diff('day', DATE '1899-12-30', opened_on) AS DOUBLE) END AS num, CASE WHEN (CASE WHEN opened_on IS NULL THEN 'blank' WHEN opened_on < DATE '1900-03-01' THEN 'text' ELSE 'date' END) = 'text' THEN strftime(opened_on, '%Y-%m-%d') END AS text FROM n_case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 7 AS col_no, CASE WHEN due_at IS NULL THEN 'blank' WHEN due_at < TIMESTAMP '1900-03-01 00:00:00' THEN 'text' ELSE 'datetime' END AS kind, CASE WHEN (CASE WHEN due_at IS NULL THEN 'blank' WHEN due_at < TIMESTAMP '1900-03-01 00:00:00' THEN 'text' ELSE 'datetime' END) = 'datetime' THEN (epoch_us(due_at) - epoch_us(TIMESTAMP '1899-12-30 00:00:00')) / 86400000000.0 END AS num, CASE WHEN (CASE WHEN due_at IS NULL THEN 'blank' WHEN due_at < TIMESTAMP '1900-03-01 00:00:00' THEN 'text' ELSE 'datetime' END) = 'text' THEN strftime(due_at, '%Y-%m-%d %H:%M:%S') END AS text FROM n_case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 8 AS col_no, CASE WHEN balance IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(balance) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END AS kind, CASE WHEN (CASE WHEN balance IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(balance) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END) = 'number' THEN CAST(balance AS DOUBLE) END AS num, CASE WHEN (CASE WHEN balance IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(balance) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END) = 'text' THEN CAST(balance AS VARCHAR) END AS text FROM n_case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 9 AS col_no, CASE WHEN days_open IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(days_open) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END AS kind, CASE WHEN (CASE WHEN days_open IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(days_open) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END) = 'number' THEN CAST(days_open AS DOUBLE) END AS num, CASE WHEN (CASE WHEN days_open IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(days_open) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END) = 'text' THEN CAST(days_open AS VARCHAR) END AS text FROM n_case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 10 AS col_no, CASE WHEN escalated IS NULL THEN 'blank' ELSE 'bool' END AS kind, CASE WHEN escalated THEN 1.0 WHEN NOT escalated THEN 0.0 END AS num, CAST(NULL AS VARCHAR) AS text FROM n_case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, row_no, 11 AS col_no, CASE WHEN comments IS NULL OR comments = '' THEN 'blank' ELSE 'text' END AS kind, CAST(NULL AS DOUBLE) AS num, CASE WHEN (CASE WHEN comments IS NULL OR comments = '' THEN 'blank' ELSE 'text' END) = 'text' THEN CASE WHEN (length(comments) + length(regexp_replace(comments, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN comments ELSE substr(comments, 1, 32767 - length(regexp_replace(substr(comments, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END END AS text FROM n_case_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, row_no, 1 AS col_no, CASE WHEN priority IS NULL OR priority = '' THEN 'blank' ELSE 'text' END AS kind, CAST(NULL AS DOUBLE) AS num, CASE WHEN (CASE WHEN priority IS NULL OR priority = '' THEN 'blank' ELSE 'text' END) = 'text' THEN CASE WHEN (length(priority) + length(regexp_replace(priority, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN priority ELSE substr(priority, 1, 32767 - length(regexp_replace(substr(priority, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END END AS text FROM n_sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, row_no, 2 AS col_no, CASE WHEN product IS NULL OR product = '' THEN 'blank' ELSE 'text' END AS kind, CAST(NULL AS DOUBLE) AS num, CASE WHEN (CASE WHEN product IS NULL OR product = '' THEN 'blank' ELSE 'text' END) = 'text' THEN CASE WHEN (length(product) + length(regexp_replace(product, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN product ELSE substr(product, 1, 32767 - length(regexp_replace(substr(product, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END END AS text FROM n_sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, row_no, 3 AS col_no, CASE WHEN n_cases IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(n_cases) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END AS kind, CASE WHEN (CASE WHEN n_cases IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(n_cases) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END) = 'number' THEN CAST(n_cases AS DOUBLE) END AS num, CASE WHEN (CASE WHEN n_cases IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(n_cases) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END) = 'text' THEN CAST(n_cases AS VARCHAR) END AS text FROM n_sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, row_no, 4 AS col_no, CASE WHEN n_late IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(n_late) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END AS kind, CASE WHEN (CASE WHEN n_late IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(n_late) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END) = 'number' THEN CAST(n_late AS DOUBLE) END AS num, CASE WHEN (CASE WHEN n_late IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(n_late) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END) = 'text' THEN CAST(n_late AS VARCHAR) END AS text FROM n_sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, row_no, 5 AS col_no, CASE WHEN pct_late IS NULL THEN 'blank' WHEN isnan(pct_late) OR isinf(pct_late) THEN 'text' ELSE 'number' END AS kind, CASE WHEN (CASE WHEN pct_late IS NULL THEN 'blank' WHEN isnan(pct_late) OR isinf(pct_late) THEN 'text' ELSE 'number' END) = 'number' THEN CAST(pct_late AS DOUBLE) END AS num, CASE WHEN (CASE WHEN pct_late IS NULL THEN 'blank' WHEN isnan(pct_late) OR isinf(pct_late) THEN 'text' ELSE 'number' END) = 'text' THEN CASE WHEN isnan(pct_late) THEN 'NaN' WHEN pct_late > 0 THEN 'Infinity' ELSE '-Infinity' END END AS text FROM n_sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, row_no, 6 AS col_no, CASE WHEN note IS NULL OR note = '' THEN 'blank' ELSE 'text' END AS kind, CAST(NULL AS DOUBLE) AS num, CASE WHEN (CASE WHEN note IS NULL OR note = '' THEN 'blank' ELSE 'text' END) = 'text' THEN CASE WHEN (length(note) + length(regexp_replace(note, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN note ELSE substr(note, 1, 32767 - length(regexp_replace(substr(note, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END END AS text FROM n_sla_summary_rows
