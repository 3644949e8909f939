-- uses: registrations, party_keys
WITH offered AS (
    SELECT fkpartyidentifier, list(DISTINCT businessregistrationnumber) AS numbers
    FROM registrations JOIN party_keys ON identifier = per_id
    GROUP BY ALL
)
SELECT o.fkpartyidentifier, sourcesystemidentifier,
       if(len(numbers) = 1, numbers[1], businessregistrationnumber) AS businessregistrationnumber,
       CASE WHEN len(numbers) = 1 THEN 'updated'
            WHEN len(numbers) > 1 THEN 'ambiguous'
            ELSE 'unmatched' END AS outcome
FROM organisation o
LEFT JOIN offered
       ON offered.fkpartyidentifier = if(sourcesystemidentifier = 3, o.fkpartyidentifier, NULL)
