WITH datasets(dataset, map_id) AS (
    SELECT 'details', map_id FROM mapping_details
    UNION ALL
    SELECT 'nodes', object_id FROM workflow_status
    UNION ALL
    SELECT if(createdon >= '2024-10-01', 'recent', 'earlier'), objectid
    FROM object_history WHERE createdon IS NOT NULL
)
SELECT *, count(*) AS row_count FROM datasets GROUP BY ALL
