-- uses: case_insolvency_dates, attribute_timeline
WITH cases AS (
    SELECT per_id, case_id, max(liquidationdate) AS liquidationdate
    FROM person_child JOIN case_insolvency_dates USING (case_id)
    WHERE kind = 'case' AND type_cd = 'CM-INSOLVNCY' AND NOT deleteflag
      AND per_id IS NOT NULL AND liquidationdate IS NOT NULL
    GROUP BY ALL
)
SELECT c.per_id, case_id, liquidationdate,
       max(value) FILTER (char_type_cd = 'CM-VATRN') AS vat_value,
       max(value) FILTER (char_type_cd = 'CM-NOEMP') AS employees_value,
       max(value) FILTER (char_type_cd = 'CM-EPMTY') AS type_value
FROM cases c
LEFT JOIN attribute_timeline t
       ON t.per_id = c.per_id AND valid_from <= liquidationdate::DATE
      AND coalesce(valid_to, DATE 'infinity') > liquidationdate::DATE
GROUP BY ALL
