-- uses: numbered_records
WITH named AS (
    SELECT *, nullif(regexp_extract(
        message, '^(?: *|Caused by: )([A-Za-z0-9._$]*(?:Exception|Error))(?::|$)', 1), '') AS name
    FROM record_lines
), traces AS (
    SELECT log_file, record_pos, arg_min(name, byte_pos) AS exception,
           arg_max(name, byte_pos) AS root_cause,
           arg_min(message[5:], byte_pos) FILTER (starts_with(message, chr(9) || 'at '))
               AS top_frame
    FROM named
    GROUP BY ALL
)
SELECT exception, root_cause, top_frame, count(*) AS record_count,
       count(DISTINCT t.log_file) AS file_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM traces t JOIN numbered_records r ON r.log_file = t.log_file AND r.byte_pos = t.record_pos
WHERE exception IS NOT NULL
GROUP BY ALL
