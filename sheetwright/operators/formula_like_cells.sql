-- String cells a spreadsheet would read as a formula or a number.
SELECT source, request_id, report_code, col_no, looks_like, count(*) AS n_cells FROM (
SELECT 'case_rows' AS source, request_id, report_code, 1 AS col_no, CASE WHEN length(case_ref) >= 2 AND substr(case_ref, 1, 1) IN ('=', '+', '-', '@') THEN 'formula' WHEN regexp_full_match(case_ref, '0[0-9]+') THEN 'leading_zero' END AS looks_like FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 2 AS col_no, CASE WHEN length(account_no) >= 2 AND substr(account_no, 1, 1) IN ('=', '+', '-', '@') THEN 'formula' WHEN regexp_full_match(account_no, '0[0-9]+') THEN 'leading_zero' END AS looks_like FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 3 AS col_no, CASE WHEN length(customer_name) >= 2 AND substr(customer_name, 1, 1) IN ('=', '+', '-', '@') THEN 'formula' WHEN regexp_full_match(customer_name, '0[0-9]+') THEN 'leading_zero' END AS looks_like FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 4 AS col_no, CASE WHEN length(product) >= 2 AND substr(product, 1, 1) IN ('=', '+', '-', '@') THEN 'formula' WHEN regexp_full_match(product, '0[0-9]+') THEN 'leading_zero' END AS looks_like FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 5 AS col_no, CASE WHEN length(status) >= 2 AND substr(status, 1, 1) IN ('=', '+', '-', '@') THEN 'formula' WHEN regexp_full_match(status, '0[0-9]+') THEN 'leading_zero' END AS looks_like FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 11 AS col_no, CASE WHEN length(comments) >= 2 AND substr(comments, 1, 1) IN ('=', '+', '-', '@') THEN 'formula' WHEN regexp_full_match(comments, '0[0-9]+') THEN 'leading_zero' END AS looks_like FROM case_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 1 AS col_no, CASE WHEN length(priority) >= 2 AND substr(priority, 1, 1) IN ('=', '+', '-', '@') THEN 'formula' WHEN regexp_full_match(priority, '0[0-9]+') THEN 'leading_zero' END AS looks_like FROM sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 2 AS col_no, CASE WHEN length(product) >= 2 AND substr(product, 1, 1) IN ('=', '+', '-', '@') THEN 'formula' WHEN regexp_full_match(product, '0[0-9]+') THEN 'leading_zero' END AS looks_like FROM sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 6 AS col_no, CASE WHEN length(note) >= 2 AND substr(note, 1, 1) IN ('=', '+', '-', '@') THEN 'formula' WHEN regexp_full_match(note, '0[0-9]+') THEN 'leading_zero' END AS looks_like FROM sla_summary_rows
) x WHERE looks_like IS NOT NULL GROUP BY ALL
