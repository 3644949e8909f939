-- uses: master_before_and_after
SELECT o.*, 'untouched' AS action
FROM organisation o
ANTI JOIN organisation_change_set c
       ON c.fkpartyidentifier = o.fkpartyidentifier AND o.sourcesystemidentifier = 3
UNION ALL BY NAME
SELECT * EXCLUDE (old), 'updated' AS action FROM master_before_and_after
UNION ALL BY NAME
SELECT c.* EXCLUDE (vat_state, employees_state, type_state, candidates),
       3 AS sourcesystemidentifier, 'T' AS selfserviceindicator, 'inserted' AS action,
       'refresh' AS modifiedby, TIMESTAMP '2025-01-01' AS modifiedon,
       'refresh' AS createdby, TIMESTAMP '2025-01-01' AS createdon
FROM organisation_change_set c ANTI JOIN master_before_and_after USING (fkpartyidentifier)
