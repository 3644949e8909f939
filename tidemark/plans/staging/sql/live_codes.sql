SELECT CASE WHEN contains(field_code, '|') THEN split_part(field_code, '|', 1) ELSE '' END AS role,
       field_code[strpos(field_code, '|') + 1:] AS code_id,
       role IN ('CM-DATAC', 'CM-DATAA', 'CM-MTROP') AND NOT starts_with(code_id, 'ZZ') AS provides,
       description,
       modifiedon
FROM ref_data
WHERE NOT deleteflag AND field_code IS NOT NULL
