SELECT log_file, reached AS byte_pos, start - reached AS missing_bytes
FROM (SELECT log_file, byte_pos AS start,
             lag(byte_pos + strlen(line) + 1, 1, 0) OVER (PARTITION BY log_file ORDER BY byte_pos)
                 AS reached
      FROM server_log)
WHERE start > reached
