SELECT log_file, byte_pos, row_number() OVER (PARTITION BY log_file ORDER BY byte_pos) AS line_no,
       regexp_replace(line, '\r$', '') AS text
FROM (SELECT DISTINCT * FROM server_log)
