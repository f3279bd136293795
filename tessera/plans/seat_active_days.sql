-- Billable days of every seat in every month of 2024-01 .. 2026-12.
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS month, CAST(m AS DATE) AS first_day, CAST(last_day(m) AS DATE) AS last_day
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
), clipped AS (
  SELECT s.id AS seat_id, s.customer_id, mo.month,
         greatest(s.activated_on, mo.first_day) AS start_day,
         least(coalesce(s.deactivated_on, mo.last_day), mo.last_day) AS end_day
  FROM seats s CROSS JOIN months mo
  WHERE s.activated_on IS NOT NULL
)
SELECT seat_id, customer_id, month, start_day, end_day, CAST(end_day - start_day + 1 AS INTEGER) AS active_days
FROM clipped WHERE start_day <= end_day
