-- uses: numbered_records
WITH options AS (
    SELECT log_file, run_no, split_part(message[16:], '=', 1) AS name,
           arg_max(message[strpos(message, '=') + 1:], byte_pos) AS value
    FROM numbered_records
    WHERE layout = 'dated' AND message LIKE 'Launch option: %=%'
    GROUP BY ALL
), boots AS (
    SELECT *, lag(run_no) OVER w AS previous_run_no, lag(settings) OVER w AS settings_before
    FROM (SELECT log_file, run_no, map_from_entries(list((name, value))) AS settings
          FROM options GROUP BY ALL)
    WINDOW w AS (PARTITION BY log_file ORDER BY run_no)
)
SELECT log_file, run_no, name, previous_run_no,
       settings_before[name] AS old_value, settings[name] AS new_value
FROM (SELECT *, unnest(list_distinct(map_keys(settings) || map_keys(settings_before))) AS name
      FROM boots WHERE previous_run_no IS NOT NULL)
WHERE old_value IS DISTINCT FROM new_value
