-- uses: business_offers
SELECT DISTINCT * EXCLUDE (changed_at) FROM business_offers WHERE changed_at >= '2024-10-01'
