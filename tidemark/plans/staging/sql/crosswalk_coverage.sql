-- uses: attribute_pivot, type_crosswalk
WITH held AS (
    SELECT 'type' AS attribute, type_value AS sourcecode, per_id FROM attribute_pivot
    UNION ALL
    SELECT 'sic', sic_value, per_id FROM attribute_pivot
)
SELECT attribute, sourcecode,
       count(DISTINCT per_id) AS person_count,
       count(DISTINCT domainreferencecode) AS target_count,
       CASE target_count WHEN 0 THEN 'unmapped' WHEN 1 THEN 'mapped' ELSE 'ambiguous' END
           AS verdict,
       CASE target_count WHEN 1 THEN max(domainreferencecode) END AS standard_code
FROM held LEFT JOIN type_crosswalk USING (sourcecode)
WHERE sourcecode IS NOT NULL
GROUP BY attribute, sourcecode
