-- The median batch numbered 1, 2, ... in queue-id order.
WITH r AS (SELECT id, row_number() OVER (ORDER BY id) AS rn, count(*) OVER () AS n FROM code_feedback)
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS history_id, id AS source_id, code_id, description
FROM code_feedback WHERE id <= (SELECT id FROM r WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
