-- uses: status_changes
SELECT map_id, history_seq, status, createdon, count(*) OVER w AS change_count
FROM status_changes
WINDOW w AS (PARTITION BY map_id)
QUALIFY history_seq = max(history_seq) OVER w
