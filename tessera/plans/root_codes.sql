-- Codes whose parent is the smallest parent value.
SELECT * FROM tariff_codes WHERE parent_id = (SELECT min(parent_id) FROM tariff_codes)
