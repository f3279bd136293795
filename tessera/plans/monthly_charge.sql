-- Every subscription's bill for every month of 2024-01 .. 2026-12.
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS month, CAST(m AS DATE) AS first_day, CAST(last_day(m) AS DATE) AS last_day,
         CAST(day(last_day(m)) AS BIGINT) AS dim
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
), days AS (
  SELECT s.customer_id, mo.month,
         least(coalesce(s.deactivated_on, mo.last_day), mo.last_day) - greatest(s.activated_on, mo.first_day) + 1 AS d
  FROM seats s CROSS JOIN months mo
  WHERE s.activated_on IS NOT NULL
), usage AS (
  SELECT customer_id, month, count(*) AS active_seats, sum(d) AS total_seat_days
  FROM days WHERE d > 0 GROUP BY 1, 2
)
SELECT sub.id AS subscription_id, sub.customer_id, mo.month,
       CAST(coalesce(u.active_seats, 0) AS BIGINT) AS active_seats,
       CAST(coalesce(u.total_seat_days, 0) AS BIGINT) AS total_seat_days,
       CAST((2 * sub.monthly_price_in_cents * coalesce(u.total_seat_days, 0) + mo.dim) // (2 * mo.dim) AS BIGINT) AS amount_cents
FROM subscriptions sub CROSS JOIN months mo
LEFT JOIN usage u ON u.customer_id = sub.customer_id AND u.month = mo.month
