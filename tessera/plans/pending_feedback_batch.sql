-- Queued rows up to the ceil(n/2)-th smallest id.
WITH r AS (SELECT id, row_number() OVER (ORDER BY id) AS rn, count(*) OVER () AS n FROM code_feedback)
SELECT * FROM code_feedback WHERE id <= (SELECT id FROM r WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
