SELECT DISTINCT object_type_id
FROM code_lists
WHERE list_name = 'object_type' AND object_type = 'MM_MAPPING' AND object_type_id IS NOT NULL
