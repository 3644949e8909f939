-- uses: numbered_records
SELECT leak.app, regexp_replace(leak.name, '\d+', '#', 'g') AS thread_family,
       count(*) AS warning_count, count(DISTINCT (log_file, run_no)) AS run_count,
       count(DISTINCT log_file) AS file_count
FROM (SELECT *, regexp_extract(
          message, '^Application \[([^\]]+)\] left thread \[([^\]]+)\] running$', ['app', 'name'])
          AS leak
      FROM numbered_records WHERE layout = 'dated')
WHERE leak.app <> ''
GROUP BY ALL
