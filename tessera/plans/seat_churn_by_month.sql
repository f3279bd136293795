-- Seat movements per customer and month of 2024-01 .. 2026-12.
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS month, CAST(m AS DATE) AS first_day, CAST(last_day(m) AS DATE) AS last_day,
         day(last_day(m)) AS dim
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
), days AS (
  SELECT s.customer_id, mo.*, s.activated_on, s.deactivated_on,
         greatest(s.activated_on, mo.first_day) AS start_day,
         least(coalesce(s.deactivated_on, mo.last_day), mo.last_day) AS end_day
  FROM seats s CROSS JOIN months mo WHERE s.activated_on IS NOT NULL
)
SELECT customer_id, month, CAST(count(*) AS BIGINT) AS active_seats,
  CAST(count(*) FILTER (WHERE activated_on BETWEEN first_day AND last_day) AS BIGINT) AS started,
  CAST(count(*) FILTER (WHERE deactivated_on BETWEEN first_day AND last_day) AS BIGINT) AS ended,
  CAST(count(*) FILTER (WHERE end_day = last_day) AS BIGINT) AS open_at_end,
  CAST(count(*) FILTER (WHERE end_day - start_day + 1 = dim) AS BIGINT) AS full_month
FROM days WHERE start_day <= end_day GROUP BY 1, 2
