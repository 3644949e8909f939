-- uses: placed_mappings
WITH nodes AS (SELECT wfn_id, node_id FROM code_lists WHERE list_name = 'workflow_node')
SELECT object_id, wfn_id, CASE
           WHEN NOT EXISTS (FROM mapping_details WHERE map_id = object_id) THEN 'no mapping'
           WHEN NOT EXISTS (FROM nodes n WHERE n.wfn_id = s.wfn_id) THEN 'no node'
           WHEN NOT EXISTS (FROM nodes n JOIN code_lists g ON g.wfs_id = n.node_id
                            WHERE g.list_name = 'workflow_stage' AND n.wfn_id = s.wfn_id)
               THEN 'no stage'
           WHEN NOT EXISTS (FROM placed_mappings p WHERE p.wfn_id = s.wfn_id) THEN 'no workflow'
       END AS problem,
       row_count
FROM (SELECT object_id, wfn_id, count(*) AS row_count
      FROM workflow_status WHERE object_type_id = (FROM mapping_type) GROUP BY ALL) s
WHERE EXISTS (FROM mapping_details WHERE map_id = object_id) IS FALSE
   OR EXISTS (FROM placed_mappings p WHERE p.wfn_id = s.wfn_id) IS FALSE
