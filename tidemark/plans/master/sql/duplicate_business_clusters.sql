-- uses: live_businesses, registrations, attribute_pivot
WITH RECURSIVE numbers AS (
    SELECT DISTINCT per_id, sort, translate(
        trim(number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS number
    FROM (SELECT per_id, 'registration' AS sort, businessregistrationnumber AS number
          FROM registrations
          UNION ALL
          SELECT per_id, 'vat', vat_value FROM attribute_pivot) held
    JOIN live_businesses USING (per_id)
    WHERE regexp_matches(held.number, '[1-9]')
), reach(per_id, origin) AS (
    SELECT per_id, per_id FROM live_businesses
    UNION
    SELECT b.per_id, origin
    FROM reach JOIN numbers a USING (per_id) JOIN numbers b USING (sort, number)
    WHERE origin < b.per_id
)
SELECT per_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY per_id
