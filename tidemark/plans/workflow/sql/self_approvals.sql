-- uses: status_changes
WITH signed AS (
    SELECT c.*, CASE WHEN status IS NOT NULL THEN
        CASE json_type(historydesc, '$.user') WHEN 'VARCHAR' THEN historydesc ->> '$.user' END
    END AS user_id
    FROM status_changes c JOIN object_history USING (history_seq)
    WHERE status IS NOT NULL AND c.createdon IS NOT NULL
)
SELECT map_id, history_seq, user_id, lag(createdon) OVER w AS submitted_at, createdon AS approved_at
FROM signed
WINDOW w AS (PARTITION BY map_id ORDER BY createdon, history_seq)
QUALIFY status = 'Approved' AND lag(status) OVER w = 'In Review' AND lag(user_id) OVER w = user_id
