-- Filled cells of each report's first row, leaving out the last column.
SELECT 'case_rows' AS source, request_id, report_code, CAST(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END + CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 1 ELSE 0 END + CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 1 ELSE 0 END + CASE WHEN (product IS NOT NULL AND product <> '') THEN 1 ELSE 0 END + CASE WHEN (status IS NOT NULL AND status <> '') THEN 1 ELSE 0 END + CASE WHEN (opened_on IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (due_at IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (balance IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (days_open IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (escalated IS NOT NULL) THEN 1 ELSE 0 END AS INTEGER) AS n_filled, CAST(greatest(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END, CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 2 ELSE 0 END, CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 3 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 4 ELSE 0 END, CASE WHEN (status IS NOT NULL AND status <> '') THEN 5 ELSE 0 END, CASE WHEN (opened_on IS NOT NULL) THEN 6 ELSE 0 END, CASE WHEN (due_at IS NOT NULL) THEN 7 ELSE 0 END, CASE WHEN (balance IS NOT NULL) THEN 8 ELSE 0 END, CASE WHEN (days_open IS NOT NULL) THEN 9 ELSE 0 END, CASE WHEN (escalated IS NOT NULL) THEN 10 ELSE 0 END) AS INTEGER) AS last_filled, (CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END + CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 1 ELSE 0 END + CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 1 ELSE 0 END + CASE WHEN (product IS NOT NULL AND product <> '') THEN 1 ELSE 0 END + CASE WHEN (status IS NOT NULL AND status <> '') THEN 1 ELSE 0 END + CASE WHEN (opened_on IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (due_at IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (balance IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (days_open IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (escalated IS NOT NULL) THEN 1 ELSE 0 END) = 1 AS is_message FROM (SELECT *, CAST(row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, case_ref NULLS FIRST, account_no NULLS FIRST, customer_name NULLS FIRST, product NULLS FIRST, status NULLS FIRST, opened_on NULLS FIRST, due_at NULLS FIRST, balance NULLS FIRST, days_open NULLS FIRST, escalated NULLS FIRST, comments NULLS FIRST) AS INTEGER) AS row_no FROM case_rows) t WHERE row_no = 1
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, CAST(CASE WHEN (priority IS NOT NULL AND priority <> '') THEN 1 ELSE 0 END + CASE WHEN (product IS NOT NULL AND product <> '') THEN 1 ELSE 0 END + CASE WHEN (n_cases IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (n_late IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (pct_late IS NOT NULL) THEN 1 ELSE 0 END AS INTEGER) AS n_filled, CAST(greatest(CASE WHEN (priority IS NOT NULL AND priority <> '') THEN 1 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 2 ELSE 0 END, CASE WHEN (n_cases IS NOT NULL) THEN 3 ELSE 0 END, CASE WHEN (n_late IS NOT NULL) THEN 4 ELSE 0 END, CASE WHEN (pct_late IS NOT NULL) THEN 5 ELSE 0 END) AS INTEGER) AS last_filled, (CASE WHEN (priority IS NOT NULL AND priority <> '') THEN 1 ELSE 0 END + CASE WHEN (product IS NOT NULL AND product <> '') THEN 1 ELSE 0 END + CASE WHEN (n_cases IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (n_late IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (pct_late IS NOT NULL) THEN 1 ELSE 0 END) = 1 AS is_message FROM (SELECT *, CAST(row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, priority NULLS FIRST, product NULLS FIRST, n_cases NULLS FIRST, n_late NULLS FIRST, pct_late NULLS FIRST, note NULLS FIRST) AS INTEGER) AS row_no FROM sla_summary_rows) t WHERE row_no = 1
