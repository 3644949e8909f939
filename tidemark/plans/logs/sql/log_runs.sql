-- uses: numbered_records
WITH marked AS (
    SELECT *, CASE WHEN layout = 'banner' THEN 'crashed'
                   WHEN layout <> 'dated' THEN NULL
                   WHEN message LIKE 'Stop request accepted%' THEN 'stopped'
                   WHEN regexp_full_match(message, 'Server ready after \d{1,15} ms') THEN 'started'
              END AS marker
    FROM numbered_records
)
SELECT log_file, run_no, min(byte_pos) AS start_pos, count(*) AS record_count,
       min(ts) FILTER (layout = 'dated') AS first_ts, max(ts) FILTER (layout = 'dated') AS last_ts,
       coalesce(arg_max(marker, byte_pos), 'unknown') AS outcome,
       split_part(arg_min(message, byte_pos) FILTER (marker = 'started'), ' ', 4)::BIGINT
           AS startup_ms
FROM marked
GROUP BY ALL
