-- Every name that a live provider offers, changed or not, with the time of its change.
-- uses: live_codes, party_keys
SELECT fkpartyidentifier, description AS organisationname, modifiedon AS changed_at
FROM live_codes JOIN party_keys ON identifier = code_id
WHERE provides
