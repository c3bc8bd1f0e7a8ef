-- Period label of every request row: As_Of_ when both dates are set and equal,
-- else 'start-' and/or 'end', as MMddyyyy.
SELECT request_id, run_date, run_date2,
       CASE WHEN run_date IS NOT NULL AND run_date2 IS NOT NULL AND run_date = run_date2
            THEN 'As_Of_' || strftime(run_date2, '%m%d%Y')
            ELSE coalesce(strftime(run_date, '%m%d%Y') || '-', '') || coalesce(strftime(run_date2, '%m%d%Y'), '')
       END AS label
FROM export_requests
