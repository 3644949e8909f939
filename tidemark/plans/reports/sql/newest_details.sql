SELECT * FROM mapping_details
WHERE map_id IS NOT NULL
QUALIFY detail_seq = max(detail_seq) OVER (PARTITION BY map_id)
