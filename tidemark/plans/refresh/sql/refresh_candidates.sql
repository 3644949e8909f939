-- uses: business_changes, provider_changes
SELECT * FROM business_changes UNION BY NAME SELECT * FROM provider_changes
