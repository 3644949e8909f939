-- Every combination that a live business offers, changed or not, with the time of its last change.
-- uses: party_keys, registrations, name_pivot, attribute_pivot
-- uses: case_insolvency_dates, type_crosswalk
WITH registered AS (
    SELECT *
    FROM registrations
    LEFT JOIN name_pivot USING (per_id)
    LEFT JOIN attribute_pivot USING (per_id)
    LEFT JOIN type_crosswalk ON sourcecode = type_value
), insolvent AS (
    SELECT per_id, liquidationdate
    FROM person_child LEFT JOIN case_insolvency_dates USING (case_id)
    WHERE kind = 'case' AND type_cd = 'CM-INSOLVNCY' AND NOT deleteflag
)
SELECT fkpartyidentifier, businessregistrationnumber, organisationname, tradingname,
       liquidationdate, vat_value AS companyvatregistrationnumber,
       CASE WHEN regexp_full_match(employees_value, '[+-]?\d+')
            THEN try_cast(employees_value AS INTEGER) END AS numberofemployees,
       domainreferencecode AS organisationtypecode, vat_state, employees_state, type_state,
       greatest(person.modifiedon, registered.modifiedon) AS changed_at
FROM person
JOIN party_keys ON identifier = per_id
LEFT JOIN registered USING (per_id)
LEFT JOIN insolvent USING (per_id)
WHERE per_or_bus_flg = 'B' AND NOT deleteflag
