-- Chunks of at most 1,048,575 rows of every larger report.
WITH z AS (
SELECT 'case_rows' AS source, request_id, report_code, count(*) AS n_rows FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, count(*) AS n_rows FROM sla_summary_rows GROUP BY request_id, report_code
), c AS (SELECT *, unnest(range(1, CAST(ceil(n_rows / 1048575.0) AS BIGINT) + 1)) AS chunk_no FROM z WHERE n_rows > 1048575)
SELECT source, request_id, report_code, CAST(chunk_no AS INTEGER) AS chunk_no, CAST((chunk_no - 1) * 1048575 + 1 AS INTEGER) AS first_row_no, CAST(least(chunk_no * 1048575, n_rows) AS INTEGER) AS last_row_no, least(chunk_no * 1048575, n_rows) - (chunk_no - 1) * 1048575 AS n_rows FROM c
