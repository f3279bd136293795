-- Seats that cannot be billed as recorded, first problem only.
SELECT * FROM (
  SELECT s.id AS seat_id, s.customer_id,
    CASE WHEN s.activated_on IS NULL THEN 'null_activation'
         WHEN s.deactivated_on < s.activated_on THEN 'ends_before_start'
         WHEN NOT EXISTS (SELECT 1 FROM subscriptions sub WHERE sub.customer_id = s.customer_id) THEN 'no_subscription'
    END AS problem
  FROM seats s
) WHERE problem IS NOT NULL
