-- One orders workbook per order year and priority; a null order date gives no period label.
SELECT CAST(year(o_orderdate) AS INTEGER) AS year, o_orderpriority AS priority,
       CASE WHEN o_orderdate IS NULL THEN ''
            ELSE strftime(make_date(year(o_orderdate), 1, 1), '%m%d%Y') || '-'
                 || strftime(make_date(year(o_orderdate), 12, 31), '%m%d%Y') || '_'
       END || 'Orders_'
       || CASE WHEN coalesce(o_orderpriority, '') <> '' THEN replace(o_orderpriority, ' ', '_') || '_' ELSE '' END
       || '02052024.xlsx' AS file_name,
       count(*) AS n_rows,
       CASE WHEN count(*) > 1048575 THEN 'too_large' ELSE 'ok' END AS status
FROM orders GROUP BY 1, 2, 3
