-- uses: ultimate_parent, attribute_pivot
WITH members AS (
    SELECT ultimate_id, per_id, depth FROM ultimate_parent WHERE NOT circular
    UNION
    SELECT ultimate_id, ultimate_id, 0 FROM ultimate_parent WHERE NOT circular
), insolvent AS (
    SELECT per_id FROM person_child
    WHERE kind = 'case' AND type_cd = 'CM-INSOLVNCY' AND NOT deleteflag
)
SELECT ultimate_id, count(*) AS member_count, max(depth) AS depth,
       (sum(try_cast(employees_value AS INTEGER))
            FILTER (regexp_full_match(employees_value, '[+-]?\d+')))::BIGINT AS employee_sum,
       count(*) FILTER (per_id IN (FROM insolvent)) AS insolvent_count
FROM members LEFT JOIN attribute_pivot USING (per_id)
GROUP BY ultimate_id
