SELECT per_id,
       max(entity_name) FILTER (type_cd = 'DBA') AS tradingname,
       max(entity_name) FILTER (type_cd <> 'DBA') AS organisationname
FROM person_child
WHERE kind = 'name' AND per_id IS NOT NULL AND NOT deleteflag
GROUP BY per_id
