-- uses: newest_details, workflow_state
SELECT map_id, CASE WHEN detail_seq IS NULL THEN 'unknown entity'
                    WHEN s.workflow_state IS NULL THEN 'no workflow state'
                    ELSE 'ok' END AS outcome
FROM (SELECT map_id FROM mapping_details UNION SELECT object_id FROM workflow_status)
LEFT JOIN newest_details USING (map_id)
LEFT JOIN workflow_state s USING (map_id)
WHERE map_id IS NOT NULL
