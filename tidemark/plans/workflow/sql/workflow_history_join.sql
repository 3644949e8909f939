-- uses: placed_mappings
SELECT map_id, detail_seq, history_seq, historytypeid, wfn_id, wfs_id, wf_id
FROM placed_mappings
JOIN mapping_details USING (map_id)
JOIN object_history ON objectid = map_id
WHERE objecttypeid = (FROM mapping_type)
