-- Each master row that a change matches, as it will be, with the row as it was in "old".
-- uses: organisation_change_set
SELECT old.fkpartyidentifier, old.sourcesystemidentifier,
       c.businessregistrationnumber, c.organisationname, c.tradingname, c.liquidationdate,
       'T' AS selfserviceindicator,
       if(vat_state = 'keep', old.companyvatregistrationnumber, c.companyvatregistrationnumber)
           AS companyvatregistrationnumber,
       if(employees_state = 'keep', old.numberofemployees, c.numberofemployees)
           AS numberofemployees,
       if(type_state = 'keep', old.organisationtypecode, c.organisationtypecode)
           AS organisationtypecode,
       'refresh' AS modifiedby, TIMESTAMP '2025-01-01' AS modifiedon,
       old.createdby, old.createdon, old
FROM organisation old JOIN organisation_change_set c USING (fkpartyidentifier)
WHERE old.sourcesystemidentifier = 3
