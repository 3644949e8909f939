-- uses: log_deployments
SELECT log_file, byte_pos, app, duration_ms, count(*) OVER recent AS baseline_count,
       avg(duration_ms) OVER recent AS baseline_ms
FROM log_deployments
WHERE duration_ms IS NOT NULL
WINDOW recent AS (
    PARTITION BY log_file, app ORDER BY byte_pos ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY duration_ms * baseline_count > 3 * sum(duration_ms) OVER recent
