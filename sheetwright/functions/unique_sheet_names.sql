-- Pack tab names made legal, then unique ignoring case in pack_position order with ' (k)' suffixes.
-- k counts earlier tabs with the same legal name, which equals the first free suffix as long as no
-- suffixed name equals another tab's legal name.
WITH tabs AS (
  SELECT report_code, pack_position,
         CAST(row_number() OVER (ORDER BY pack_position, report_code) AS INTEGER) AS tab_no,
         regexp_replace(replace(substr(report_name, 1, 31), '_', ' '), '[:\\/?*\[\]]', '_', 'g') AS legal
  FROM report_catalog WHERE pack_position IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY lower(legal) ORDER BY tab_no) AS k FROM tabs
)
SELECT report_code, tab_no,
       CASE WHEN k = 1 THEN legal
            ELSE substr(legal, 1, 31 - length(' (' || k || ')')) || ' (' || k || ')' END AS sheet_name
FROM numbered
