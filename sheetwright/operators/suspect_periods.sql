-- Live requests with a reversed period or a date more than 366 days after submission.
WITH live AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
           ORDER BY submitted_at DESC, received_at DESC, kind DESC NULLS LAST, report_code DESC NULLS LAST,
                    run_date DESC NULLS LAST, run_date2 DESC NULLS LAST, product_category DESC NULLS LAST,
                    requested_by DESC NULLS LAST) AS rn
    FROM export_requests) WHERE rn = 1
)
SELECT * FROM (
  SELECT request_id, run_date, run_date2, submitted_at,
         CASE WHEN run_date IS NOT NULL AND run_date2 IS NOT NULL AND run_date > run_date2 THEN 'reversed'
              WHEN run_date > submitted_at + INTERVAL 366 DAY OR run_date2 > submitted_at + INTERVAL 366 DAY THEN 'future'
         END AS flag
  FROM live) WHERE flag IS NOT NULL
