-- uses: newest_details, named_datasets
SELECT map_id, dataset AS section, coalesce(row_count, 0) AS line_count
FROM (SELECT map_id, unnest(['details', 'nodes', 'recent', 'earlier']) AS dataset
      FROM newest_details)
LEFT JOIN named_datasets USING (map_id, dataset)
