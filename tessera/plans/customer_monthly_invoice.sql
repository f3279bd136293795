-- Per customer and month: subscriptions, seat days and invoice total, 2024-01 .. 2026-12.
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS month, CAST(m AS DATE) AS first_day, CAST(last_day(m) AS DATE) AS last_day,
         CAST(day(last_day(m)) AS BIGINT) AS dim
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
), days AS (
  SELECT s.customer_id, mo.month,
         least(coalesce(s.deactivated_on, mo.last_day), mo.last_day) - greatest(s.activated_on, mo.first_day) + 1 AS d
  FROM seats s CROSS JOIN months mo WHERE s.activated_on IS NOT NULL
), usage AS (SELECT customer_id, month, sum(d) AS sd FROM days WHERE d > 0 GROUP BY 1, 2),
bills AS (
  SELECT sub.customer_id, mo.month, coalesce(u.sd, 0) AS sd,
         (2 * sub.monthly_price_in_cents * coalesce(u.sd, 0) + mo.dim) // (2 * mo.dim) AS amount
  FROM subscriptions sub CROSS JOIN months mo
  LEFT JOIN usage u ON u.customer_id = sub.customer_id AND u.month = mo.month
)
SELECT customer_id, month, CAST(count(*) AS BIGINT) AS subscriptions, CAST(sum(sd) AS BIGINT) AS seat_days,
       CAST(sum(amount) AS BIGINT) AS amount_cents
FROM bills GROUP BY 1, 2
