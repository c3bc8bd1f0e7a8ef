-- One line-item workbook per ship month; a null ship date gives no period label.
SELECT CAST(year(l_shipdate) AS INTEGER) AS year, CAST(month(l_shipdate) AS INTEGER) AS month,
       CASE WHEN l_shipdate IS NULL THEN ''
            ELSE strftime(make_date(year(l_shipdate), month(l_shipdate), 1), '%m%d%Y') || '-'
                 || strftime(last_day(make_date(year(l_shipdate), month(l_shipdate), 1)), '%m%d%Y') || '_'
       END || 'LineItems_02052024.xlsx' AS file_name,
       count(*) AS n_rows,
       CASE WHEN count(*) > 1048575 THEN 'too_large' ELSE 'ok' END AS status
FROM lineitem GROUP BY 1, 2, 3
