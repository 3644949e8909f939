-- uses: status_changes
SELECT history_seq, status,
       CASE WHEN b - a >= 15 THEN substr(historydesc, a + 12, b - a - 15) END AS sliced,
       sliced IS NOT DISTINCT FROM status AS agrees
FROM status_changes
JOIN (SELECT *, strpos(historydesc, '"toStatus"') AS a, strpos(historydesc, '"fromNode"') AS b
      FROM object_history) USING (history_seq)
