-- uses: workflow_stays
SELECT status, next_status, count(*) AS move_count, count(DISTINCT map_id) AS mapping_count,
       count(*) / sum(count(*)) OVER (PARTITION BY status) AS share,
       median(stay_seconds::DOUBLE) AS median_seconds
FROM workflow_stays
WHERE next_status IS NOT NULL
GROUP BY status, next_status
