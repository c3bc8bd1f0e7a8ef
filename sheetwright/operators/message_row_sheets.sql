-- Reports whose first data row is a message row, with the message.
SELECT 'case_rows' AS source, t.request_id, t.report_code, CAST(greatest(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END, CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 2 ELSE 0 END, CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 3 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 4 ELSE 0 END, CASE WHEN (status IS NOT NULL AND status <> '') THEN 5 ELSE 0 END, CASE WHEN (opened_on IS NOT NULL) THEN 6 ELSE 0 END, CASE WHEN (due_at IS NOT NULL) THEN 7 ELSE 0 END, CASE WHEN (balance IS NOT NULL) THEN 8 ELSE 0 END, CASE WHEN (days_open IS NOT NULL) THEN 9 ELSE 0 END, CASE WHEN (escalated IS NOT NULL) THEN 10 ELSE 0 END) AS INTEGER) AS message_col, CASE WHEN (greatest(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END, CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 2 ELSE 0 END, CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 3 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 4 ELSE 0 END, CASE WHEN (status IS NOT NULL AND status <> '') THEN 5 ELSE 0 END, CASE WHEN (opened_on IS NOT NULL) THEN 6 ELSE 0 END, CASE WHEN (due_at IS NOT NULL) THEN 7 ELSE 0 END, CASE WHEN (balance IS NOT NULL) THEN 8 ELSE 0 END, CASE WHEN (days_open IS NOT NULL) THEN 9 ELSE 0 END, CASE WHEN (escalated IS NOT NULL) THEN 10 ELSE 0 END)) = 1 THEN case_ref WHEN (greatest(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END, CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 2 ELSE 0 END, CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 3 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 4 ELSE 0 END, CASE WHEN (status IS NOT NULL AND status <> '') THEN 5 ELSE 0 END, CASE WHEN (opened_on IS NOT NULL) THEN 6 ELSE 0 END, CASE WHEN (due_at IS NOT NULL) THEN 7 ELSE 0 END, CASE WHEN (balance IS NOT NULL) THEN 8 ELSE 0 END, CASE WHEN (days_open IS NOT NULL) THEN 9 ELSE 0 END, CASE WHEN (escalated IS NOT NULL) THEN 10 ELSE 0 END)) = 2 THEN account_no WHEN (greatest(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END, CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 2 ELSE 0 END, CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 3 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 4 ELSE 0 END, CASE WHEN (status IS NOT NULL AND status <> '') THEN 5 ELSE 0 END, CASE WHEN (opened_on IS NOT NULL) THEN 6 ELSE 0 END, CASE WHEN (due_at IS NOT NULL) THEN 7 ELSE 0 END, CASE WHEN (balance IS NOT NULL) THEN 8 ELSE 0 END, CASE WHEN (days_open IS NOT NULL) THEN 9 ELSE 0 END, CASE WHEN (escalated IS NOT NULL) THEN 10 ELSE 0 END)) = 3 THEN customer_name WHEN (greatest(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END, CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 2 ELSE 0 END, CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 3 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 4 ELSE 0 END, CASE WHEN (status IS NOT NULL AND status <> '') THEN 5 ELSE 0 END, CASE WHEN (opened_on IS NOT NULL) THEN 6 ELSE 0 END, CASE WHEN (due_at IS NOT NULL) THEN 7 ELSE 0 END, CASE WHEN (balance IS NOT NULL) THEN 8 ELSE 0 END, CASE WHEN (days_open IS NOT NULL) THEN 9 ELSE 0 END, CASE WHEN (escalated IS NOT NULL) THEN 10 ELSE 0 END)) = 4 THEN product WHEN (greatest(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END, CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 2 ELSE 0 END, CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 3 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 4 ELSE 0 END, CASE WHEN (status IS NOT NULL AND status <> '') THEN 5 ELSE 0 END, CASE WHEN (opened_on IS NOT NULL) THEN 6 ELSE 0 END, CASE WHEN (due_at IS NOT NULL) THEN 7 ELSE 0 END, CASE WHEN (balance IS NOT NULL) THEN 8 ELSE 0 END, CASE WHEN (days_open IS NOT NULL) THEN 9 ELSE 0 END, CASE WHEN (escalated IS NOT NULL) THEN 10 ELSE 0 END)) = 5 THEN status WHEN (greatest(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END, CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 2 ELSE 0 END, CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 3 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 4 ELSE 0 END, CASE WHEN (status IS NOT NULL AND status <> '') THEN 5 ELSE 0 END, CASE WHEN (opened_on IS NOT NULL) THEN 6 ELSE 0 END, CASE WHEN (due_at IS NOT NULL) THEN 7 ELSE 0 END, CASE WHEN (balance IS NOT NULL) THEN 8 ELSE 0 END, CASE WHEN (days_open IS NOT NULL) THEN 9 ELSE 0 END, CASE WHEN (escalated IS NOT NULL) THEN 10 ELSE 0 END)) = 6 THEN CAST(opened_on AS VARCHAR) WHEN (greatest(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END, CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 2 ELSE 0 END, CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 3 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 4 ELSE 0 END, CASE WHEN (status IS NOT NULL AND status <> '') THEN 5 ELSE 0 END, CASE WHEN (opened_on IS NOT NULL) THEN 6 ELSE 0 END, CASE WHEN (due_at IS NOT NULL) THEN 7 ELSE 0 END, CASE WHEN (balance IS NOT NULL) THEN 8 ELSE 0 END, CASE WHEN (days_open IS NOT NULL) THEN 9 ELSE 0 END, CASE WHEN (escalated IS NOT NULL) THEN 10 ELSE 0 END)) = 7 THEN CAST(due_at AS VARCHAR) WHEN (greatest(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END, CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 2 ELSE 0 END, CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 3 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 4 ELSE 0 END, CASE WHEN (status IS NOT NULL AND status <> '') THEN 5 ELSE 0 END, CASE WHEN (opened_on IS NOT NULL) THEN 6 ELSE 0 END, CASE WHEN (due_at IS NOT NULL) THEN 7 ELSE 0 END, CASE WHEN (balance IS NOT NULL) THEN 8 ELSE 0 END, CASE WHEN (days_open IS NOT NULL) THEN 9 ELSE 0 END, CASE WHEN (escalated IS NOT NULL) THEN 10 ELSE 0 END)) = 8 THEN CAST(balance AS VARCHAR) WHEN (greatest(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END, CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 2 ELSE 0 END, CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 3 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 4 ELSE 0 END, CASE WHEN (status IS NOT NULL AND status <> '') THEN 5 ELSE 0 END, CASE WHEN (opened_on IS NOT NULL) THEN 6 ELSE 0 END, CASE WHEN (due_at IS NOT NULL) THEN 7 ELSE 0 END, CASE WHEN (balance IS NOT NULL) THEN 8 ELSE 0 END, CASE WHEN (days_open IS NOT NULL) THEN 9 ELSE 0 END, CASE WHEN (escalated IS NOT NULL) THEN 10 ELSE 0 END)) = 9 THEN CAST(days_open AS VARCHAR) WHEN (greatest(CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END, CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 2 ELSE 0 END, CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 3 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 4 ELSE 0 END, CASE WHEN (status IS NOT NULL AND status <> '') THEN 5 ELSE 0 END, CASE WHEN (opened_on IS NOT NULL) THEN 6 ELSE 0 END, CASE WHEN (due_at IS NOT NULL) THEN 7 ELSE 0 END, CASE WHEN (balance IS NOT NULL) THEN 8 ELSE 0 END, CASE WHEN (days_open IS NOT NULL) THEN 9 ELSE 0 END, CASE WHEN (escalated IS NOT NULL) THEN 10 ELSE 0 END)) = 10 THEN CAST(escalated AS VARCHAR) END AS message_text, n.n_rows FROM (SELECT *, CAST(row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, case_ref NULLS FIRST, account_no NULLS FIRST, customer_name NULLS FIRST, product NULLS FIRST, status NULLS FIRST, opened_on NULLS FIRST, due_at NULLS FIRST, balance NULLS FIRST, days_open NULLS FIRST, escalated NULLS FIRST, comments NULLS FIRST) AS INTEGER) AS row_no FROM case_rows) t JOIN (SELECT request_id, report_code, count(*) AS n_rows FROM case_rows GROUP BY request_id, report_code) n USING (request_id, report_code) WHERE row_no = 1 AND (CASE WHEN (case_ref IS NOT NULL AND case_ref <> '') THEN 1 ELSE 0 END + CASE WHEN (account_no IS NOT NULL AND account_no <> '') THEN 1 ELSE 0 END + CASE WHEN (customer_name IS NOT NULL AND customer_name <> '') THEN 1 ELSE 0 END + CASE WHEN (product IS NOT NULL AND product <> '') THEN 1 ELSE 0 END + CASE WHEN (status IS NOT NULL AND status <> '') THEN 1 ELSE 0 END + CASE WHEN (opened_on IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (due_at IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (balance IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (days_open IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (escalated IS NOT NULL) THEN 1 ELSE 0 END) = 1
UNION ALL
SELECT 'sla_summary_rows' AS source, t.request_id, t.report_code, CAST(greatest(CASE WHEN (priority IS NOT NULL AND priority <> '') THEN 1 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 2 ELSE 0 END, CASE WHEN (n_cases IS NOT NULL) THEN 3 ELSE 0 END, CASE WHEN (n_late IS NOT NULL) THEN 4 ELSE 0 END, CASE WHEN (pct_late IS NOT NULL) THEN 5 ELSE 0 END) AS INTEGER) AS message_col, CASE WHEN (greatest(CASE WHEN (priority IS NOT NULL AND priority <> '') THEN 1 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 2 ELSE 0 END, CASE WHEN (n_cases IS NOT NULL) THEN 3 ELSE 0 END, CASE WHEN (n_late IS NOT NULL) THEN 4 ELSE 0 END, CASE WHEN (pct_late IS NOT NULL) THEN 5 ELSE 0 END)) = 1 THEN priority WHEN (greatest(CASE WHEN (priority IS NOT NULL AND priority <> '') THEN 1 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 2 ELSE 0 END, CASE WHEN (n_cases IS NOT NULL) THEN 3 ELSE 0 END, CASE WHEN (n_late IS NOT NULL) THEN 4 ELSE 0 END, CASE WHEN (pct_late IS NOT NULL) THEN 5 ELSE 0 END)) = 2 THEN product WHEN (greatest(CASE WHEN (priority IS NOT NULL AND priority <> '') THEN 1 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 2 ELSE 0 END, CASE WHEN (n_cases IS NOT NULL) THEN 3 ELSE 0 END, CASE WHEN (n_late IS NOT NULL) THEN 4 ELSE 0 END, CASE WHEN (pct_late IS NOT NULL) THEN 5 ELSE 0 END)) = 3 THEN CAST(n_cases AS VARCHAR) WHEN (greatest(CASE WHEN (priority IS NOT NULL AND priority <> '') THEN 1 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 2 ELSE 0 END, CASE WHEN (n_cases IS NOT NULL) THEN 3 ELSE 0 END, CASE WHEN (n_late IS NOT NULL) THEN 4 ELSE 0 END, CASE WHEN (pct_late IS NOT NULL) THEN 5 ELSE 0 END)) = 4 THEN CAST(n_late AS VARCHAR) WHEN (greatest(CASE WHEN (priority IS NOT NULL AND priority <> '') THEN 1 ELSE 0 END, CASE WHEN (product IS NOT NULL AND product <> '') THEN 2 ELSE 0 END, CASE WHEN (n_cases IS NOT NULL) THEN 3 ELSE 0 END, CASE WHEN (n_late IS NOT NULL) THEN 4 ELSE 0 END, CASE WHEN (pct_late IS NOT NULL) THEN 5 ELSE 0 END)) = 5 THEN CASE WHEN isnan(pct_late) THEN 'NaN' WHEN isinf(pct_late) AND pct_late > 0 THEN 'Infinity' WHEN isinf(pct_late) THEN '-Infinity' ELSE CAST(pct_late AS VARCHAR) END END AS message_text, n.n_rows FROM (SELECT *, CAST(row_number() OVER (PARTITION BY request_id, report_code ORDER BY row_seq NULLS FIRST, priority NULLS FIRST, product NULLS FIRST, n_cases NULLS FIRST, n_late NULLS FIRST, pct_late NULLS FIRST, note NULLS FIRST) AS INTEGER) AS row_no FROM sla_summary_rows) t JOIN (SELECT request_id, report_code, count(*) AS n_rows FROM sla_summary_rows GROUP BY request_id, report_code) n USING (request_id, report_code) WHERE row_no = 1 AND (CASE WHEN (priority IS NOT NULL AND priority <> '') THEN 1 ELSE 0 END + CASE WHEN (product IS NOT NULL AND product <> '') THEN 1 ELSE 0 END + CASE WHEN (n_cases IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (n_late IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (pct_late IS NOT NULL) THEN 1 ELSE 0 END) = 1
