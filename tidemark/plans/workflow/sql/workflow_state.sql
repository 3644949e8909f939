-- uses: latest_statuses, placed_mappings
SELECT map_id, history_seq, status AS workflow_state
FROM latest_statuses
SEMI JOIN placed_mappings USING (map_id)
SEMI JOIN mapping_details USING (map_id)
