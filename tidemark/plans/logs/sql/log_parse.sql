-- uses: log_lines
WITH tried AS (
    -- Each pattern captures date, time, level, thread, logger and message, empty where it has none.
    SELECT *,
           regexp_extract(
               text, '(?s)^(\d\d-[A-Z][a-z][a-z]-\d{4}) (\d\d:\d\d:\d\d\.\d{3}) '
                     || '([A-Z]+) \[([^\]]+)\] ([^ ]+) (.*)',
               ['d', 't', 'level', 'thread', 'logger', 'message']) AS dated,
           regexp_extract(
               text, '(?s)^()(\d\d:\d\d:\d\d\.\d{3}) \[([^\]]+)\] ([A-Z]+) ([^ ]+) - (.*)',
               ['d', 't', 'thread', 'level', 'logger', 'message']) AS timed,
           regexp_extract(
               text, '(?s)^()(\d\d:\d\d:\d\d,\d{3}) \|-([A-Z]+)() in ([^ ]+) - (.*)',
               ['d', 't', 'level', 'thread', 'logger', 'message']) AS status,
           regexp_extract(
               text, '(?s)^()()log4j:([A-Z]+)()() (.*)',
               ['d', 't', 'level', 'thread', 'logger', 'message']) AS untimed
    FROM log_lines
), matched AS (
    SELECT *, CASE WHEN dated.level <> '' THEN dated WHEN timed.level <> '' THEN timed
                   WHEN status.level <> '' THEN status WHEN untimed.level <> '' THEN untimed
              END AS found
    FROM tried
), headed AS (
    SELECT *, CASE WHEN (found.t = '' OR regexp_matches(found.t, '^([01]\d|2[0-3]):[0-5]\d:[0-5]'))
                    AND (found.d = '' OR year(try_strptime(found.d, '%d-%b-%Y')) > 0)
                   THEN found END AS head
    FROM matched
)
SELECT log_file, byte_pos,
       CASE WHEN head.d <> '' THEN 'dated'
            WHEN head.thread <> '' THEN 'timed'
            WHEN head.t <> '' THEN 'status'
            WHEN head.level <> '' THEN 'untimed'
            WHEN text = '' THEN 'blank'
            WHEN regexp_matches(text, '^( |\t|Caused by: )') THEN 'continuation'
            WHEN text LIKE '#%' THEN 'banner'
            ELSE 'bare' END AS layout,
       try_strptime(head.d, '%d-%b-%Y')::DATE AS log_date,
       date_diff('millisecond', TIME '00:00', replace(nullif(head.t, ''), ',', '.')::TIME)
           AS time_ms,
       head.level, nullif(head.thread, '') AS thread, nullif(head.logger, '') AS logger,
       coalesce(head.message, text) AS message
FROM headed
