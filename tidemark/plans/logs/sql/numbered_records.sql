-- uses: record_lines
WITH folded AS (
    SELECT log_file, record_pos AS byte_pos, count(*) AS line_count,
           string_agg(message, chr(10) ORDER BY record_lines.byte_pos) FILTER (NOT starts) AS detail
    FROM record_lines
    GROUP BY log_file, record_pos
)
SELECT log_file, byte_pos, line_no, run_no, layout,
       same_day + to_days(CASE WHEN same_day < last_dated - INTERVAL 12 HOUR THEN 1
                               WHEN same_day > last_dated + INTERVAL 12 HOUR THEN -1
                               ELSE 0 END) AS ts,
       level, thread, logger, message, line_count, detail
FROM (SELECT *, last_dated::DATE + to_milliseconds(time_ms) AS same_day FROM record_lines)
JOIN folded USING (log_file, byte_pos)
