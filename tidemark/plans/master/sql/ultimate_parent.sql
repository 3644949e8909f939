WITH RECURSIVE newest AS (
    SELECT per_id, trim(char_val_fk1, ' ') AS parent_id
    FROM person_attr
    WHERE char_type_cd = 'CM-PARNT' AND NOT deleteflag AND per_id IS NOT NULL
    QUALIFY effdt = max(effdt) OVER (PARTITION BY per_id)
), links AS (
    SELECT per_id, max(parent_id) AS parent_id FROM newest WHERE parent_id <> '' GROUP BY per_id
), ancestors(per_id, ancestor) AS (
    SELECT per_id, parent_id FROM links
    UNION
    SELECT a.per_id, l.parent_id FROM ancestors a JOIN links l ON l.per_id = a.ancestor
)
SELECT per_id, parent_id,
       max(ancestor) FILTER (ancestor NOT IN (SELECT per_id FROM links)) AS ultimate_id,
       CASE WHEN bool_or(ancestor NOT IN (SELECT per_id FROM links)) THEN count(*) END AS depth,
       bool_and(ancestor IN (SELECT per_id FROM links)) AS circular
FROM links JOIN ancestors USING (per_id)
GROUP BY per_id, parent_id
