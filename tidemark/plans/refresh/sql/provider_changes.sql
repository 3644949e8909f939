-- uses: provider_offers
SELECT DISTINCT * EXCLUDE (changed_at) FROM provider_offers WHERE changed_at >= '2024-10-01'
