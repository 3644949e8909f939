-- uses: live_codes, party_keys
SELECT code_id,
       string_agg(DISTINCT role, '|' ORDER BY role) AS prefixes,
       first(description ORDER BY modifiedon DESC NULLS LAST, description DESC NULLS LAST)
           AS description,
       bool_or(provides) AS is_provider,
       (SELECT count(*) FROM party_keys k WHERE k.identifier = code_id) AS party_keys
FROM live_codes
GROUP BY code_id
