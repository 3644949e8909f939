SELECT per_id, per_id_nbr AS businessregistrationnumber
FROM person_child
WHERE kind = 'id' AND type_cd = 'COREG' AND NOT deleteflag AND per_id IS NOT NULL
