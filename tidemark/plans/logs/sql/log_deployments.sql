-- uses: numbered_records
WITH events AS (
    SELECT *, regexp_full_match(message, 'Installing application [^ ]+') AS is_start,
           split_part(message, ' ', if(is_start, 3, 2)) AS path,
           CASE WHEN NOT is_start THEN ts END AS done_at,
           CASE WHEN NOT is_start THEN replace(split_part(message, ' ', 5), ',', '') END AS took
    FROM numbered_records
    WHERE layout = 'dated' AND regexp_full_match(
        message, 'Installing application [^ ]+|Application [^ ]+ installed in \d[\d,]{0,14} ms')
)
SELECT log_file, byte_pos, run_no, regexp_replace(split_part(path, '/', -1), '\.war$', '') AS app,
       ts AS started_at, lead(done_at) OVER w AS finished_at,
       (lead(took) OVER w)::BIGINT AS duration_ms
FROM events
WINDOW w AS (PARTITION BY log_file, run_no, path ORDER BY byte_pos)
QUALIFY is_start
