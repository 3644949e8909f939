-- uses: master_before_and_after
WITH compared AS (
    SELECT fkpartyidentifier, unnest([
        ['businessregistrationnumber', old.businessregistrationnumber, businessregistrationnumber],
        ['organisationname', old.organisationname, organisationname],
        ['tradingname', old.tradingname, tradingname],
        ['liquidationdate', old.liquidationdate::VARCHAR, liquidationdate::VARCHAR],
        ['selfserviceindicator', old.selfserviceindicator, selfserviceindicator],
        ['companyvatregistrationnumber',
         old.companyvatregistrationnumber, companyvatregistrationnumber],
        ['numberofemployees', old.numberofemployees::VARCHAR, numberofemployees::VARCHAR],
        ['organisationtypecode', old.organisationtypecode, organisationtypecode],
        ['foundeddate', old.foundeddate::VARCHAR, NULL],
        ['legalentitycode', old.legalentitycode, NULL],
        ['legalorganisationcode', old.legalorganisationcode, NULL],
        ['billformattypecode', old.billformattypecode, NULL],
        ['partyannualconsumptionvalue', old.partyannualconsumptionvalue::VARCHAR, NULL]
    ]) AS cell
    FROM master_before_and_after
)
SELECT fkpartyidentifier, cell[1] AS field,
       if(ends_with(cell[1], 'date'), left(cell[2], 19), cell[2]) AS old_value,
       if(ends_with(cell[1], 'date'), left(cell[3], 19), cell[3]) AS new_value
FROM compared
WHERE cell[2] IS DISTINCT FROM cell[3]
