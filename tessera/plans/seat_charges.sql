-- Unrounded prorated charge per subscription, seat and month.
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS month, CAST(m AS DATE) AS first_day, CAST(last_day(m) AS DATE) AS last_day,
         CAST(day(last_day(m)) AS INTEGER) AS dim
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
), days AS (
  SELECT s.id AS seat_id, s.customer_id, mo.month, mo.dim,
         CAST(least(coalesce(s.deactivated_on, mo.last_day), mo.last_day) - greatest(s.activated_on, mo.first_day) + 1 AS INTEGER) AS d
  FROM seats s CROSS JOIN months mo
  WHERE s.activated_on IS NOT NULL
)
SELECT sub.id AS subscription_id, d.seat_id, d.month, d.d AS active_days, d.dim AS days_in_month,
       sub.monthly_price_in_cents * least(d.d / d.dim, 1.0) AS charge_cents
FROM days d JOIN subscriptions sub ON sub.customer_id = d.customer_id
WHERE d.d > 0
