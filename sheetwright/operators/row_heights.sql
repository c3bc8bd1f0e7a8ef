-- Data rows whose cut text holds a line feed are capped at 15 points.
SELECT 'case_rows' AS source, request_id, report_code, row_no, (coalesce(position(chr(10) IN CASE WHEN (length(case_ref) + length(regexp_replace(case_ref, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN case_ref ELSE substr(case_ref, 1, 32767 - length(regexp_replace(substr(case_ref, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(account_no) + length(regexp_replace(account_no, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN account_no ELSE substr(account_no, 1, 32767 - length(regexp_replace(substr(account_no, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(customer_name) + length(regexp_replace(customer_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN customer_name ELSE substr(customer_name, 1, 32767 - length(regexp_replace(substr(customer_name, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(product) + length(regexp_replace(product, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN product ELSE substr(product, 1, 32767 - length(regexp_replace(substr(product, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(status) + length(regexp_replace(status, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN status ELSE substr(status, 1, 32767 - length(regexp_replace(substr(status, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(comments) + length(regexp_replace(comments, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN comments ELSE substr(comments, 1, 32767 - length(regexp_replace(substr(comments, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false)) AS is_tall, CASE WHEN (coalesce(position(chr(10) IN CASE WHEN (length(case_ref) + length(regexp_replace(case_ref, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN case_ref ELSE substr(case_ref, 1, 32767 - length(regexp_replace(substr(case_ref, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(account_no) + length(regexp_replace(account_no, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN account_no ELSE substr(account_no, 1, 32767 - length(regexp_replace(substr(account_no, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(customer_name) + length(regexp_replace(customer_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN customer_name ELSE substr(customer_name, 1, 32767 - length(regexp_replace(substr(customer_name, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(product) + length(regexp_replace(product, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN product ELSE substr(product, 1, 32767 - length(regexp_replace(substr(product, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(status) + length(regexp_replace(status, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN status ELSE substr(status, 1, 32767 - length(regexp_replace(substr(status, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(comments) + length(regexp_replace(comments, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN comments ELSE substr(comments, 1, 32767 - length(regexp_replace(substr(comments, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false)) THEN 15.0 END AS height FROM (SELECT *, CAST(row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, case_ref NULLS FIRST, account_no NULLS FIRST, customer_name NULLS FIRST, product NULLS FIRST, status NULLS FIRST, opened_on NULLS FIRST, due_at NULLS FIRST, balance NULLS FIRST, days_open NULLS FIRST, escalated NULLS FIRST, comments NULLS FIRST) AS INTEGER) AS row_no FROM case_rows) t
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, row_no, (coalesce(position(chr(10) IN CASE WHEN (length(priority) + length(regexp_replace(priority, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN priority ELSE substr(priority, 1, 32767 - length(regexp_replace(substr(priority, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(product) + length(regexp_replace(product, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN product ELSE substr(product, 1, 32767 - length(regexp_replace(substr(product, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(note) + length(regexp_replace(note, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN note ELSE substr(note, 1, 32767 - length(regexp_replace(substr(note, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false)) AS is_tall, CASE WHEN (coalesce(position(chr(10) IN CASE WHEN (length(priority) + length(regexp_replace(priority, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN priority ELSE substr(priority, 1, 32767 - length(regexp_replace(substr(priority, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(product) + length(regexp_replace(product, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN product ELSE substr(product, 1, 32767 - length(regexp_replace(substr(product, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false) OR coalesce(position(chr(10) IN CASE WHEN (length(note) + length(regexp_replace(note, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN note ELSE substr(note, 1, 32767 - length(regexp_replace(substr(note, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END) > 0, false)) THEN 15.0 END AS height FROM (SELECT *, CAST(row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, priority NULLS FIRST, product NULLS FIRST, n_cases NULLS FIRST, n_late NULLS FIRST, pct_late NULLS FIRST, note NULLS FIRST) AS INTEGER) AS row_no FROM sla_summary_rows) t
