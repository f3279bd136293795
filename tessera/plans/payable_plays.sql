-- Payable and free radio plays per UTC day and mode.
WITH s AS (SELECT DISTINCT * FROM play_signals),
p AS (
  SELECT request_id, coalesce(max(mode) FILTER (WHERE kind = 'start'), max(mode) FILTER (WHERE kind = 'end')) AS mode,
         max(ts) FILTER (WHERE kind = 'start') AS st, max(ts) FILTER (WHERE kind = 'end') AS et,
         max(outcome) FILTER (WHERE kind = 'end') AS outcome
  FROM s GROUP BY request_id
)
SELECT CAST(et AT TIME ZONE 'UTC' AS DATE) AS play_date, mode,
       CAST(count(*) FILTER (WHERE epoch_us(et) - epoch_us(st) >= 30000000) AS BIGINT) AS payable,
       CAST(count(*) FILTER (WHERE epoch_us(et) - epoch_us(st) < 30000000) AS BIGINT) AS free
FROM p WHERE st IS NOT NULL AND et IS NOT NULL AND coalesce(outcome, '') <> 'error'
  AND mode IN ('release_radio', 'people_radio', 'person_radio', 'artist_radio', 'feature_radio', 'decibel_radio')
GROUP BY 1, 2
