-- One workbook per key of four tables; names must differ over all of them, ignoring case.
WITH keyed AS (
  SELECT 'Events' AS report_name, CAST(CAST(ts AS DATE) AS VARCHAR) AS key_1, event_type AS key_2,
         coalesce('As_Of_' || strftime(CAST(ts AS DATE), '%m%d%Y') || '_', '') AS period, event_type AS category FROM events
  UNION ALL SELECT 'Parts', p_brand, NULL, '', p_brand FROM part
  UNION ALL SELECT 'Suppliers', CAST(s_nationkey AS VARCHAR), NULL, '', CAST(s_nationkey AS VARCHAR) FROM supplier
  UNION ALL SELECT 'Embeddings', CAST(label AS VARCHAR), NULL, '', CAST(label AS VARCHAR) FROM embeddings
),
named AS (
  SELECT report_name, key_1, key_2, count(*) AS n_rows,
         period || report_name || '_' || CASE WHEN coalesce(category, '') = '' THEN '' ELSE replace(category, ' ', '_') || '_' END
         || '02052024.xlsx' AS file_name
  FROM keyed GROUP BY report_name, key_1, key_2, period, category
)
SELECT report_name, key_1, key_2, file_name, n_rows,
       CASE WHEN count(*) OVER (PARTITION BY lower(file_name)) > 1 THEN 'duplicate_name'
            WHEN n_rows > 1048575 THEN 'too_large' ELSE 'ok' END AS status
FROM named
