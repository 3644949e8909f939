-- Each parsed line with the position of its record, its run and the last date before it.
-- uses: log_parse
WITH marked AS (
    SELECT *, lag(layout) OVER (PARTITION BY log_file ORDER BY byte_pos) AS layout_before,
           layout_before IS NULL OR NOT (layout IN ('continuation', 'blank')
                                         OR layout = 'banner' AND layout_before = 'banner')
               AS starts
    FROM log_parse
)
SELECT *, max(byte_pos) FILTER (starts) OVER so_far AS record_pos,
       row_number() OVER so_far AS line_no,
       count(*) FILTER (layout = 'bare' AND message LIKE 'VM launch:%') OVER so_far AS run_no,
       last_value(log_date + to_milliseconds(time_ms) IGNORE NULLS) OVER so_far AS last_dated
FROM marked
WINDOW so_far AS (PARTITION BY log_file ORDER BY byte_pos)
