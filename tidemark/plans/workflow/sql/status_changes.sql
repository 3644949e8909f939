-- uses: mapping_type
SELECT history_seq, objectid AS map_id, createdon,
       CASE WHEN json_valid(historydesc) THEN
           CASE json_type(historydesc, '$.toStatus')
               WHEN 'VARCHAR' THEN json_extract_string(historydesc, '$.toStatus') END
       END AS status
FROM object_history
WHERE objectid IS NOT NULL
  AND objecttypeid = (FROM mapping_type)
  AND historytypeid IN (SELECT historytypeid FROM code_lists
                        WHERE list_name = 'history_type' AND historytypename = 'STATUSCHANGE')
