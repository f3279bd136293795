-- Started, finished and unpaid events per UTC hour and mode.
WITH playback AS (
WITH s AS (SELECT DISTINCT * FROM play_signals),
p AS (
  SELECT request_id,
         coalesce(max(mode) FILTER (WHERE kind = 'start'), max(mode) FILTER (WHERE kind = 'end')) AS mode,
         max(ts) FILTER (WHERE kind = 'start') AS st, max(ts) FILTER (WHERE kind = 'end') AS et,
         max(outcome) FILTER (WHERE kind = 'end') AS outcome
  FROM s GROUP BY request_id
), radio AS (SELECT unnest(['release_radio', 'people_radio', 'person_radio', 'artist_radio', 'feature_radio', 'decibel_radio']) AS m)
SELECT request_id, mode, 'sample_link' AS event_tag, st AS event_ts, CAST(NULL AS BIGINT) AS elapsed_ms
FROM p WHERE st IS NOT NULL AND mode = 'sample_link'
UNION ALL
SELECT request_id, mode, mode || '_start', st, NULL FROM p
WHERE st IS NOT NULL AND (mode IN (SELECT m FROM radio) OR mode IN ('lib', 'sample'))
UNION ALL
SELECT request_id, mode,
       CASE WHEN mode IN (SELECT m FROM radio) AND epoch_us(et) - epoch_us(st) < 30000000 THEN mode || '_incomplete' ELSE mode || '_complete' END,
       et, CAST(trunc((epoch_us(et) - epoch_us(st)) / 1000.0) AS BIGINT)
FROM p WHERE st IS NOT NULL AND et IS NOT NULL AND coalesce(outcome, '') <> 'error'
  AND (mode IN (SELECT m FROM radio) OR mode IN ('lib', 'sample'))
), downloads AS (
WITH s AS (SELECT DISTINCT * FROM play_signals WHERE mode IN ('download', 'viral_download'))
SELECT request_id, mode, 'download_start' AS event_tag, ts AS event_ts, token_id FROM s WHERE mode = 'download' AND kind = 'start'
UNION ALL
SELECT request_id, mode, 'download_complete', ts, token_id FROM s WHERE mode = 'download' AND kind = 'end' AND outcome = 'eof'
UNION ALL
SELECT request_id, mode, 'viral_download', ts, token_id FROM s WHERE mode = 'viral_download' AND kind = 'end' AND outcome = 'eof'
), events AS (
  SELECT mode, event_tag, event_ts FROM playback UNION ALL SELECT mode, event_tag, event_ts FROM downloads
)
SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, mode,
       CAST(count(*) FILTER (WHERE event_tag LIKE '%\_start' ESCAPE '\') AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE event_tag LIKE '%\_complete' ESCAPE '\' OR event_tag IN ('sample_link', 'viral_download')) AS BIGINT) AS completes,
       CAST(count(*) FILTER (WHERE event_tag LIKE '%\_incomplete' ESCAPE '\') AS BIGINT) AS incompletes
FROM events GROUP BY 1, 2
