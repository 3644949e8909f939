-- uses: duplicate_business_clusters, registrations, name_pivot, attribute_pivot
WITH offers AS (
    SELECT per_id, 'registration' AS field, businessregistrationnumber AS text FROM registrations
    UNION ALL SELECT per_id, 'name', organisationname FROM name_pivot
    UNION ALL SELECT per_id, 'trading', tradingname FROM name_pivot
    UNION ALL SELECT per_id, 'vat', vat_value FROM attribute_pivot
    UNION ALL SELECT per_id, 'type', type_value FROM attribute_pivot
    UNION ALL SELECT per_id, 'employees', try_cast(employees_value AS INTEGER)::VARCHAR
              FROM attribute_pivot WHERE regexp_full_match(employees_value, '[+-]?\d+')
), candidates AS (
    SELECT cluster_id, field, trim(text, ' ') AS offer, count(DISTINCT per_id) AS members,
           coalesce(max(modifiedon), '-infinity') AS changed
    FROM offers JOIN duplicate_business_clusters USING (per_id) JOIN person USING (per_id)
    WHERE trim(text, ' ') <> ''
    GROUP BY ALL
), winners AS (
    SELECT cluster_id, field, offer,
           CASE 1 WHEN count(*) OVER (PARTITION BY cluster_id, field) THEN 'only'
                  WHEN count(*) OVER (PARTITION BY cluster_id, field, members) THEN 'commonest'
                  WHEN count(*) OVER (PARTITION BY cluster_id, field, members, changed)
                  THEN 'newest' ELSE 'greatest' END AS rule
    FROM candidates
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cluster_id, field
        ORDER BY members DESC, changed DESC,
                 if(field = 'employees', try_cast(offer AS INTEGER), 0) DESC, offer DESC)
)
SELECT cluster_id, cluster_size,
       max(offer) FILTER (field = 'registration') AS registration_value,
       max(rule) FILTER (field = 'registration') AS registration_rule,
       max(offer) FILTER (field = 'name') AS name_value,
       max(rule) FILTER (field = 'name') AS name_rule,
       max(offer) FILTER (field = 'trading') AS trading_value,
       max(rule) FILTER (field = 'trading') AS trading_rule,
       max(offer) FILTER (field = 'vat') AS vat_value,
       max(rule) FILTER (field = 'vat') AS vat_rule,
       max(offer) FILTER (field = 'employees')::INTEGER AS employees_value,
       max(rule) FILTER (field = 'employees') AS employees_rule,
       max(offer) FILTER (field = 'type') AS type_value,
       max(rule) FILTER (field = 'type') AS type_rule
FROM (SELECT DISTINCT cluster_id, cluster_size FROM duplicate_business_clusters)
LEFT JOIN winners USING (cluster_id)
GROUP BY ALL
