-- uses: newest_details, status_changes
WITH lines(map_id, section, item, value) AS (
    SELECT map_id, 'header', detail_seq, map_name FROM newest_details
    UNION ALL
    SELECT map_id, 'statuses', history_seq, status FROM status_changes
    UNION ALL
    SELECT objectid, 'activity', historytypeid, count(*)::VARCHAR
    FROM object_history WHERE objecttypeid = (FROM mapping_type) GROUP BY objectid, historytypeid
)
SELECT map_id, section,
       row_number() OVER (PARTITION BY map_id, section ORDER BY item NULLS LAST) AS position,
       item, value
FROM lines SEMI JOIN newest_details USING (map_id)
