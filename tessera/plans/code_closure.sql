-- Every parent link above every code, with its distance (0 = direct parent).
WITH RECURSIVE c(ancestor, descendant, depth) AS (
  SELECT parent_id, code_id, 0 FROM tariff_codes
  UNION ALL
  SELECT c.ancestor, t.code_id, c.depth + 1 FROM c JOIN tariff_codes t ON t.parent_id = c.descendant
)
SELECT ancestor, descendant, CAST(depth AS INTEGER) AS depth FROM c
