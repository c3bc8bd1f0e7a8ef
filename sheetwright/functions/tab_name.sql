-- Pack tab names: the first 31 UTF-16 code units of the report name, '_' shown as a space.
SELECT report_code, pack_position,
       replace(substr(report_name, 1, (SELECT max(k) FROM range(0, 32) t(k)
                        WHERE length(substr(report_name, 1, k))
                              + length(regexp_replace(substr(report_name, 1, k), '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 31)),
               '_', ' ') AS tab_name
FROM report_catalog WHERE pack_position IS NOT NULL
