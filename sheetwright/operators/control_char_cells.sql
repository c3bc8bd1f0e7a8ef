-- String cells holding code points XML forbids, or literal _xHHHH_ sequences.
SELECT source, request_id, report_code, col_no, sum(c) AS n_control, sum(e) AS n_escape_like FROM (
SELECT 'case_rows' AS source, request_id, report_code, 1 AS col_no, CASE WHEN regexp_matches(case_ref, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]') THEN 1 ELSE 0 END AS c, CASE WHEN regexp_matches(case_ref, '_x[0-9A-Fa-f]{4}_') THEN 1 ELSE 0 END AS e FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 2 AS col_no, CASE WHEN regexp_matches(account_no, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]') THEN 1 ELSE 0 END AS c, CASE WHEN regexp_matches(account_no, '_x[0-9A-Fa-f]{4}_') THEN 1 ELSE 0 END AS e FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 3 AS col_no, CASE WHEN regexp_matches(customer_name, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]') THEN 1 ELSE 0 END AS c, CASE WHEN regexp_matches(customer_name, '_x[0-9A-Fa-f]{4}_') THEN 1 ELSE 0 END AS e FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 4 AS col_no, CASE WHEN regexp_matches(product, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]') THEN 1 ELSE 0 END AS c, CASE WHEN regexp_matches(product, '_x[0-9A-Fa-f]{4}_') THEN 1 ELSE 0 END AS e FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 5 AS col_no, CASE WHEN regexp_matches(status, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]') THEN 1 ELSE 0 END AS c, CASE WHEN regexp_matches(status, '_x[0-9A-Fa-f]{4}_') THEN 1 ELSE 0 END AS e FROM case_rows
UNION ALL
SELECT 'case_rows' AS source, request_id, report_code, 11 AS col_no, CASE WHEN regexp_matches(comments, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]') THEN 1 ELSE 0 END AS c, CASE WHEN regexp_matches(comments, '_x[0-9A-Fa-f]{4}_') THEN 1 ELSE 0 END AS e FROM case_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 1 AS col_no, CASE WHEN regexp_matches(priority, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]') THEN 1 ELSE 0 END AS c, CASE WHEN regexp_matches(priority, '_x[0-9A-Fa-f]{4}_') THEN 1 ELSE 0 END AS e FROM sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 2 AS col_no, CASE WHEN regexp_matches(product, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]') THEN 1 ELSE 0 END AS c, CASE WHEN regexp_matches(product, '_x[0-9A-Fa-f]{4}_') THEN 1 ELSE 0 END AS e FROM sla_summary_rows
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, 6 AS col_no, CASE WHEN regexp_matches(note, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]') THEN 1 ELSE 0 END AS c, CASE WHEN regexp_matches(note, '_x[0-9A-Fa-f]{4}_') THEN 1 ELSE 0 END AS e FROM sla_summary_rows
) x GROUP BY ALL HAVING sum(c) + sum(e) > 0
