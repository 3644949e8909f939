-- uses: log_runs
WITH streaks AS (
    SELECT log_file, min(run_no) AS first_run_no, count(*) AS crash_count,
           first(last_ts ORDER BY run_no) AS down_from
    FROM (SELECT *, run_no - row_number() OVER (PARTITION BY log_file ORDER BY run_no) AS island
          FROM log_runs WHERE outcome = 'crashed')
    GROUP BY log_file, island
)
SELECT s.*, r.first_ts AS up_again, epoch_ms(r.first_ts) - epoch_ms(down_from) AS outage_ms
FROM streaks s
LEFT JOIN log_runs r ON r.log_file = s.log_file AND r.run_no = first_run_no + crash_count
