-- Start and completion events of downloads.
WITH s AS (SELECT DISTINCT * FROM play_signals WHERE mode IN ('download', 'viral_download'))
SELECT request_id, mode, 'download_start' AS event_tag, ts AS event_ts, token_id FROM s WHERE mode = 'download' AND kind = 'start'
UNION ALL
SELECT request_id, mode, 'download_complete', ts, token_id FROM s WHERE mode = 'download' AND kind = 'end' AND outcome = 'eof'
UNION ALL
SELECT request_id, mode, 'viral_download', ts, token_id FROM s WHERE mode = 'viral_download' AND kind = 'end' AND outcome = 'eof'
