-- uses: latest_statuses
SELECT row_number() OVER (ORDER BY createdon, map_id) AS place, map_id, status,
       createdon AS waiting_since
FROM latest_statuses
WHERE status NOT IN ('Published', 'Withdrawn') AND createdon IS NOT NULL
QUALIFY place <= 100
