-- uses: party_keys
WITH sources AS (
    SELECT fkpartyidentifier, deleteflag, modifiedon
    FROM party_keys JOIN person ON per_id = identifier AND per_or_bus_flg = 'B'
    UNION ALL
    SELECT fkpartyidentifier, deleteflag, modifiedon
    FROM (SELECT *, unnest(['CM-DATAC', 'CM-DATAA', 'CM-MTROP']) AS role FROM party_keys)
    JOIN ref_data ON field_code = role || '|' || identifier
    WHERE NOT starts_with(identifier, 'ZZ')
), gone AS (
    SELECT fkpartyidentifier AS gone_key, max(modifiedon) AS deleted_on
    FROM sources
    WHERE deleteflag
      AND fkpartyidentifier NOT IN (SELECT fkpartyidentifier FROM sources WHERE NOT deleteflag)
    GROUP BY ALL
)
SELECT organisation.*, gone_key IS NOT NULL AS retired, deleted_on
FROM organisation LEFT JOIN gone ON gone_key = fkpartyidentifier AND sourcesystemidentifier = 3
