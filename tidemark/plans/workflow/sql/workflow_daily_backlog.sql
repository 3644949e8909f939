-- uses: workflow_stays
SELECT midnight::DATE AS day, status, count(*) AS mapping_count,
       min(entered_at) AS oldest_entered_at
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) days(midnight)
JOIN workflow_stays
  ON entered_at <= midnight AND coalesce(left_at, TIMESTAMP 'infinity') > midnight
GROUP BY ALL
