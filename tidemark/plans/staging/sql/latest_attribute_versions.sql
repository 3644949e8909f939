SELECT a.* EXCLUDE (loadedon)
FROM person_attr a
WHERE a.char_type_cd IN ('CM-VATRN', 'CM-NOEMP', 'CM-EPMTY', 'CM-SIC') AND a.per_id IS NOT NULL
QUALIFY effdt = max(effdt) FILTER (NOT deleteflag) OVER (PARTITION BY per_id, char_type_cd)
