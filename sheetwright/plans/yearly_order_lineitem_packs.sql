-- One two-tab pack per order year: order rows and the line items of those orders.
WITH o AS (SELECT CAST(year(o_orderdate) AS INTEGER) AS year, o_orderkey FROM orders),
oy AS (SELECT year, count(*) AS n_order_rows FROM o GROUP BY year),
ly AS (SELECT o.year, count(*) AS n_line_rows FROM lineitem l JOIN o ON l.l_orderkey = o.o_orderkey GROUP BY o.year)
SELECT oy.year,
       CASE WHEN oy.year IS NULL THEN ''
            ELSE strftime(make_date(oy.year, 1, 1), '%m%d%Y') || '-' || strftime(make_date(oy.year, 12, 31), '%m%d%Y') || '_'
       END || 'SLA_Reports_02052024.xlsx' AS file_name,
       2 AS n_sheets,
       oy.n_order_rows,
       coalesce(ly.n_line_rows, 0) AS n_line_rows,
       CASE WHEN oy.n_order_rows > 1048575 OR coalesce(ly.n_line_rows, 0) > 1048575 THEN 'too_large' ELSE 'ok' END AS status
FROM oy LEFT JOIN ly ON oy.year IS NOT DISTINCT FROM ly.year
