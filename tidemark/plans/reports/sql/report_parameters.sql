-- uses: newest_details, workflow_state
SELECT *
FROM (SELECT map_id, map_id::VARCHAR AS "MAPID", 'sections/' AS "SUBREPORT_DIR",
             'Example' AS "LICENSEDTO", 'Internal use' AS "FOOTER",
             COLUMNS('user_defined(\d)') AS 'USER_DEFINED_FIELD\1',
             if(history_seq IS NULL, 'none', workflow_state) AS "WORKFLOW_STATE"
      FROM newest_details LEFT JOIN workflow_state USING (map_id))
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (map_id))))
