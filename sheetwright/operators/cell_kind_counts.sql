-- Cells of each exported column by kind, over whole tables.
SELECT source, col_no, column_name, kind, count(*) AS n_cells FROM (
SELECT 'case_rows' AS source, 1 AS col_no, 'case_ref' AS column_name, CASE WHEN case_ref IS NULL OR case_ref = '' THEN 'blank' ELSE 'text' END AS kind FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, 2 AS col_no, 'account_no' AS column_name, CASE WHEN account_no IS NULL OR account_no = '' THEN 'blank' ELSE 'text' END AS kind FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, 3 AS col_no, 'customer_name' AS column_name, CASE WHEN customer_name IS NULL OR customer_name = '' THEN 'blank' ELSE 'text' END AS kind FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, 4 AS col_no, 'product' AS column_name, CASE WHEN product IS NULL OR product = '' THEN 'blank' ELSE 'text' END AS kind FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, 5 AS col_no, 'status' AS column_name, CASE WHEN status IS NULL OR status = '' THEN 'blank' ELSE 'text' END AS kind FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, 6 AS col_no, 'opened_on' AS column_name, CASE WHEN opened_on IS NULL THEN 'blank' WHEN opened_on < DATE '1900-03-01' THEN 'text' ELSE 'date' END AS kind FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, 7 AS col_no, 'due_at' AS column_name, CASE WHEN due_at IS NULL THEN 'blank' WHEN due_at < TIMESTAMP '1900-03-01 00:00:00' THEN 'text' ELSE 'datetime' END AS kind FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, 8 AS col_no, 'balance' AS column_name, CASE WHEN balance IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(balance) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END AS kind FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, 9 AS col_no, 'days_open' AS column_name, CASE WHEN days_open IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(days_open) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END AS kind FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, 10 AS col_no, 'escalated' AS column_name, CASE WHEN escalated IS NULL THEN 'blank' ELSE 'bool' END AS kind FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, 11 AS col_no, 'comments' AS column_name, CASE WHEN comments IS NULL OR comments = '' THEN 'blank' ELSE 'text' END AS kind FROM case_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, 1 AS col_no, 'priority' AS column_name, CASE WHEN priority IS NULL OR priority = '' THEN 'blank' ELSE 'text' END AS kind FROM sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, 2 AS col_no, 'product' AS column_name, CASE WHEN product IS NULL OR product = '' THEN 'blank' ELSE 'text' END AS kind FROM sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, 3 AS col_no, 'n_cases' AS column_name, CASE WHEN n_cases IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(n_cases) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END AS kind FROM sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, 4 AS col_no, 'n_late' AS column_name, CASE WHEN n_late IS NULL THEN 'blank' WHEN length(trim(replace(CAST(abs(n_late) AS VARCHAR), '.', ''), '0')) > 15 THEN 'text' ELSE 'number' END AS kind FROM sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, 5 AS col_no, 'pct_late' AS column_name, CASE WHEN pct_late IS NULL THEN 'blank' WHEN isnan(pct_late) OR isinf(pct_late) THEN 'text' ELSE 'number' END AS kind FROM sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, 6 AS col_no, 'note' AS column_name, CASE WHEN note IS NULL OR note = '' THEN 'blank' ELSE 'text' END AS kind FROM sla_summary_rows
) x GROUP BY ALL
