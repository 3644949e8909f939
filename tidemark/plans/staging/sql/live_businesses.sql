SELECT DISTINCT per_id
FROM person
WHERE per_or_bus_flg = 'B' AND NOT deleteflag AND per_id IS NOT NULL
