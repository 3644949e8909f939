-- uses: mapping_type
SELECT s.object_id AS map_id, n.wfn_id, g.wfs_id, w.wf_id
FROM workflow_status s
JOIN code_lists n ON n.list_name = 'workflow_node' AND n.wfn_id = s.wfn_id
JOIN code_lists g ON g.list_name = 'workflow_stage' AND g.wfs_id = n.node_id
JOIN code_lists w ON w.list_name = 'workflow' AND w.wf_id = n.wf_id
WHERE s.object_type_id = (FROM mapping_type)
