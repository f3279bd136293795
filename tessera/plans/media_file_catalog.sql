-- Recorded and actual sizes of media files.
SELECT media_id, length, CAST(octet_length(content) AS BIGINT) AS byte_count, length = octet_length(content) AS matches FROM media_files
