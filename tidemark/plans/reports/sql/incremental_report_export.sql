-- uses: report_dataset, report_parameters
SELECT map_id,
       if(EXISTS (FROM object_history
                  WHERE objectid = map_id AND objecttypeid = (FROM mapping_type)
                    AND createdon >= '2024-10-01'), 2, 1) AS export_run,
       if(map_name <> '', map_name, map_id::VARCHAR) AS report_name,
       value AS workflow_state, status_lines, activity_lines
FROM newest_details
JOIN (FROM report_parameters WHERE name = 'WORKFLOW_STATE') USING (map_id)
JOIN (SELECT map_id, count(*) FILTER (section = 'statuses') AS status_lines,
             count(*) FILTER (section = 'activity') AS activity_lines
      FROM report_dataset GROUP BY map_id) USING (map_id)
