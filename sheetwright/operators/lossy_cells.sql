-- Non-string values that must be stored as text, by reason.
SELECT source, request_id, report_code, col_no, reason, count(*) AS n_cells FROM (
SELECT 'case_rows' AS source, request_id, report_code, 6 AS col_no, CASE WHEN opened_on < DATE '1900-03-01' THEN 'before_1900' END AS reason FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 7 AS col_no, CASE WHEN due_at < TIMESTAMP '1900-03-01 00:00:00' THEN 'before_1900' END AS reason FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 8 AS col_no, CASE WHEN length(trim(replace(CAST(abs(balance) AS VARCHAR), '.', ''), '0')) > 15 THEN 'digits' END AS reason FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 9 AS col_no, CASE WHEN length(trim(replace(CAST(abs(days_open) AS VARCHAR), '.', ''), '0')) > 15 THEN 'digits' END AS reason FROM case_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 3 AS col_no, CASE WHEN length(trim(replace(CAST(abs(n_cases) AS VARCHAR), '.', ''), '0')) > 15 THEN 'digits' END AS reason FROM sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 4 AS col_no, CASE WHEN length(trim(replace(CAST(abs(n_late) AS VARCHAR), '.', ''), '0')) > 15 THEN 'digits' END AS reason FROM sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 5 AS col_no, CASE WHEN isnan(pct_late) OR isinf(pct_late) THEN 'not_finite' END AS reason FROM sla_summary_rows
) x WHERE reason IS NOT NULL GROUP BY ALL
