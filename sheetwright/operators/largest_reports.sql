-- The ten reports with the most rows and their share of all rows.
WITH z AS (
SELECT 'case_rows' AS source, request_id, report_code, count(*) AS n_rows FROM case_rows GROUP BY request_id, report_code
UNION ALL
SELECT 'sla_summary_rows' AS source, request_id, report_code, count(*) AS n_rows FROM sla_summary_rows GROUP BY request_id, report_code
), r AS (SELECT *, row_number() OVER (ORDER BY n_rows DESC, request_id, report_code, source) AS rank, n_rows / sum(n_rows) OVER () AS share FROM z)
SELECT CAST(rank AS INTEGER) AS rank, source, request_id, report_code, n_rows, share FROM r WHERE rank <= 10
