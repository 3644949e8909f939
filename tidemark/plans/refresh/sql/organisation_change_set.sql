-- uses: refresh_candidates
SELECT *, count(*) OVER (PARTITION BY fkpartyidentifier) AS candidates
FROM refresh_candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY fkpartyidentifier
    ORDER BY liquidationdate DESC, businessregistrationnumber DESC, organisationname DESC,
             tradingname DESC, companyvatregistrationnumber DESC, numberofemployees DESC,
             organisationtypecode DESC, vat_state DESC, employees_state DESC, type_state DESC)
