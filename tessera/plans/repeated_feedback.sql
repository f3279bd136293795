-- Texts queued two or more times per code, compared after NFC, lower case and spacing.
-- Lower case is the full Unicode mapping, so dotted capital I becomes i plus a combining dot.
WITH n AS (
  SELECT code_id, id, regexp_replace(regexp_replace(lower(replace(nfc_normalize(description), chr(304), 'i' || chr(775))),
           '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS norm_text
  FROM code_feedback WHERE description IS NOT NULL
)
SELECT code_id, norm_text, CAST(count(*) AS BIGINT) AS copies, min(id) AS first_id, max(id) AS last_id
FROM n WHERE norm_text <> '' GROUP BY 1, 2 HAVING count(*) >= 2
