-- uses: status_changes
WITH openings AS (
    SELECT * FROM status_changes
    WHERE status IS NOT NULL AND createdon IS NOT NULL
    QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY map_id ORDER BY createdon, history_seq)
)
SELECT map_id, row_number() OVER w AS stay_no, status, createdon AS entered_at,
       lead(status) OVER w AS next_status, lead(createdon) OVER w AS left_at,
       (epoch_us(left_at) - epoch_us(createdon)) // 1000000 AS stay_seconds
FROM openings
WINDOW w AS (PARTITION BY map_id ORDER BY createdon, history_seq)
