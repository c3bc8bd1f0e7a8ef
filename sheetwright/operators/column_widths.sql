-- Fitted width of every report column: min(255, max(header, longest line) + 2).
SELECT 'case_rows' AS source, request_id, report_code, 1 AS col_no, 'case_ref' AS header, CAST(least(255, greatest(8, coalesce(max(coalesce(list_max(list_transform(string_split(CASE WHEN (length(case_ref) + length(regexp_replace(case_ref, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN case_ref ELSE substr(case_ref, 1, 32767 - length(regexp_replace(substr(case_ref, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END, chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 2 AS col_no, 'account_no' AS header, CAST(least(255, greatest(10, coalesce(max(coalesce(list_max(list_transform(string_split(CASE WHEN (length(account_no) + length(regexp_replace(account_no, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN account_no ELSE substr(account_no, 1, 32767 - length(regexp_replace(substr(account_no, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END, chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 3 AS col_no, 'customer_name' AS header, CAST(least(255, greatest(13, coalesce(max(coalesce(list_max(list_transform(string_split(CASE WHEN (length(customer_name) + length(regexp_replace(customer_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN customer_name ELSE substr(customer_name, 1, 32767 - length(regexp_replace(substr(customer_name, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END, chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 4 AS col_no, 'product' AS header, CAST(least(255, greatest(7, coalesce(max(coalesce(list_max(list_transform(string_split(CASE WHEN (length(product) + length(regexp_replace(product, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN product ELSE substr(product, 1, 32767 - length(regexp_replace(substr(product, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END, chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 5 AS col_no, 'status' AS header, CAST(least(255, greatest(6, coalesce(max(coalesce(list_max(list_transform(string_split(CASE WHEN (length(status) + length(regexp_replace(status, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN status ELSE substr(status, 1, 32767 - length(regexp_replace(substr(status, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END, chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 6 AS col_no, 'opened_on' AS header, CAST(least(255, greatest(9, coalesce(max(coalesce(list_max(list_transform(string_split(CAST(opened_on AS VARCHAR), chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 7 AS col_no, 'due_at' AS header, CAST(least(255, greatest(6, coalesce(max(coalesce(list_max(list_transform(string_split(CAST(due_at AS VARCHAR), chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 8 AS col_no, 'balance' AS header, CAST(least(255, greatest(7, coalesce(max(coalesce(list_max(list_transform(string_split(CAST(balance AS VARCHAR), chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 9 AS col_no, 'days_open' AS header, CAST(least(255, greatest(9, coalesce(max(coalesce(list_max(list_transform(string_split(CAST(days_open AS VARCHAR), chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 10 AS col_no, 'escalated' AS header, CAST(least(255, greatest(9, coalesce(max(coalesce(list_max(list_transform(string_split(CAST(escalated AS VARCHAR), chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 11 AS col_no, 'comments' AS header, CAST(least(255, greatest(8, coalesce(max(coalesce(list_max(list_transform(string_split(CASE WHEN (length(comments) + length(regexp_replace(comments, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN comments ELSE substr(comments, 1, 32767 - length(regexp_replace(substr(comments, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END, chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 1 AS col_no, 'priority' AS header, CAST(least(255, greatest(8, coalesce(max(coalesce(list_max(list_transform(string_split(CASE WHEN (length(priority) + length(regexp_replace(priority, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN priority ELSE substr(priority, 1, 32767 - length(regexp_replace(substr(priority, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END, chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM sla_summary_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 2 AS col_no, 'product' AS header, CAST(least(255, greatest(7, coalesce(max(coalesce(list_max(list_transform(string_split(CASE WHEN (length(product) + length(regexp_replace(product, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN product ELSE substr(product, 1, 32767 - length(regexp_replace(substr(product, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END, chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM sla_summary_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 3 AS col_no, 'n_cases' AS header, CAST(least(255, greatest(7, coalesce(max(coalesce(list_max(list_transform(string_split(CAST(n_cases AS VARCHAR), chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM sla_summary_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 4 AS col_no, 'n_late' AS header, CAST(least(255, greatest(6, coalesce(max(coalesce(list_max(list_transform(string_split(CAST(n_late AS VARCHAR), chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM sla_summary_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 5 AS col_no, 'pct_late' AS header, CAST(least(255, greatest(8, coalesce(max(coalesce(list_max(list_transform(string_split(CASE WHEN isnan(pct_late) THEN 'NaN' WHEN isinf(pct_late) AND pct_late > 0 THEN 'Infinity' WHEN isinf(pct_late) THEN '-Infinity' ELSE CAST(pct_late AS VARCHAR) END, chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM sla_summary_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 6 AS col_no, 'note' AS header, CAST(least(255, greatest(4, coalesce(max(coalesce(list_max(list_transform(string_split(CASE WHEN (length(note) + length(regexp_replace(note, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) <= 32767 THEN note ELSE substr(note, 1, 32767 - length(regexp_replace(substr(note, 1, 32767), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) END, chr(10)), lambda l: length(l))), 0)), 0)) + 2) AS INTEGER) AS width FROM sla_summary_rows GROUP BY request_id, report_code
