SELECT history_seq, objectid AS map_id, 'it''s ?' AS label, historydesc LIKE '%?%' AS has_question
FROM object_history
WHERE objectid = (SELECT objectid FROM object_history WHERE objectid IS NOT NULL
                  GROUP BY objectid ORDER BY count(*) DESC, objectid LIMIT 1)
