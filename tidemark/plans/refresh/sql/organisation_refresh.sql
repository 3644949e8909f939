-- uses: organisation_upsert
SELECT * EXCLUDE (action) FROM organisation_upsert WHERE action <> 'inserted'
