-- uses: log_records
SELECT date_trunc('hour', ts) AS hour_start, level, logger, count(*) AS record_count,
       sum(line_count)::BIGINT AS line_count, count(DISTINCT log_file) AS file_count
FROM log_records
WHERE level IS NOT NULL
GROUP BY ALL
