-- uses: organisation_change_set
WITH reload AS (
    SELECT DISTINCT ON (fkpartyidentifier) *
    FROM (SELECT * FROM business_offers UNION ALL BY NAME SELECT * FROM provider_offers)
    ORDER BY liquidationdate DESC, businessregistrationnumber DESC, organisationname DESC,
             tradingname DESC, companyvatregistrationnumber DESC, numberofemployees DESC,
             organisationtypecode DESC, vat_state DESC, employees_state DESC, type_state DESC
), cells AS (
    -- Field, old value, incremental value, full value, incremental state, full state.
    SELECT fkpartyidentifier, i.candidates IS NOT NULL AS was_refreshed, unnest([
        ['businessregistrationnumber', o.businessregistrationnumber,
         i.businessregistrationnumber, f.businessregistrationnumber],
        ['organisationname', o.organisationname, i.organisationname, f.organisationname],
        ['tradingname', o.tradingname, i.tradingname, f.tradingname],
        ['liquidationdate', o.liquidationdate::VARCHAR,
         i.liquidationdate::VARCHAR, f.liquidationdate::VARCHAR],
        ['companyvatregistrationnumber', o.companyvatregistrationnumber,
         i.companyvatregistrationnumber, f.companyvatregistrationnumber, i.vat_state, f.vat_state],
        ['numberofemployees', o.numberofemployees::VARCHAR, i.numberofemployees::VARCHAR,
         f.numberofemployees::VARCHAR, i.employees_state, f.employees_state],
        ['organisationtypecode', o.organisationtypecode,
         i.organisationtypecode, f.organisationtypecode, i.type_state, f.type_state]
    ]) AS cell
    FROM organisation o
    JOIN reload f USING (fkpartyidentifier)
    LEFT JOIN organisation_change_set i USING (fkpartyidentifier)
    WHERE o.sourcesystemidentifier = 3
), results AS (
    SELECT fkpartyidentifier, cell[1] AS field, was_refreshed,
           if(NOT was_refreshed OR cell[5] = 'keep', cell[2], cell[3]) AS step_by_step,
           if(cell[6] = 'keep', cell[2], cell[4]) AS at_once
    FROM cells
)
SELECT fkpartyidentifier, field,
       if(field = 'liquidationdate', left(step_by_step, 19), step_by_step) AS incremental_value,
       if(field = 'liquidationdate', left(at_once, 19), at_once) AS full_value,
       was_refreshed
FROM results
WHERE step_by_step IS DISTINCT FROM at_once
