-- uses: business_changes, live_businesses
SELECT per_id, CASE
    WHEN NOT EXISTS (FROM person q WHERE q.per_id = p.per_id AND q.per_or_bus_flg = 'B')
        THEN 'not business'
    WHEN per_id NOT IN (FROM live_businesses) THEN 'not live'
    WHEN NOT EXISTS (FROM party_keys WHERE identifier = per_id) THEN 'no party'
    WHEN NOT EXISTS (FROM party_keys JOIN business_changes USING (fkpartyidentifier)
                     WHERE identifier = per_id) THEN 'unchanged'
    WHEN NOT EXISTS (FROM party_keys JOIN organisation USING (fkpartyidentifier)
                     WHERE identifier = per_id AND sourcesystemidentifier = 3) THEN 'no target'
    WHEN per_id NOT IN (SELECT per_id FROM registrations) THEN 'unregistered'
    ELSE 'updated' END AS outcome
FROM (SELECT DISTINCT per_id FROM person WHERE per_id IS NOT NULL) p
