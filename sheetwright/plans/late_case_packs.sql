-- Cases per due month that were open after their due date, by product (tab 1) and by status (tab 2).
WITH cases AS (
  SELECT DISTINCT case_ref, account_no, customer_name, product, status, opened_on, due_at, balance, days_open, escalated, comments
  FROM case_rows WHERE opened_on IS NOT NULL AND due_at IS NOT NULL AND days_open IS NOT NULL
),
judged AS (
  SELECT CAST(date_trunc('month', due_at) AS DATE) AS due_month, product, status,
         CAST(opened_on AS DATE) + days_open > CAST(due_at AS DATE) AS late
  FROM cases
),
grouped AS (
  SELECT due_month, 1 AS tab_no, product AS group_value, count(*) AS n_cases, count(*) FILTER (late) AS n_late
  FROM judged GROUP BY due_month, product
  UNION ALL
  SELECT due_month, 2, status, count(*), count(*) FILTER (late) FROM judged GROUP BY due_month, status
)
SELECT due_month, tab_no, group_value, n_cases, n_late, 100.0 * n_late / n_cases AS pct_late,
       strftime(due_month, '%m%d%Y') || '-' || strftime(last_day(due_month), '%m%d%Y') || '_SLA_Reports_02052024.xlsx' AS file_name
FROM grouped
