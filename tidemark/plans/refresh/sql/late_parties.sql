-- The party rows of businesses and providers with a change that a monthly cut-off missed.
-- uses: latest_attribute_versions, live_businesses, registrations
WITH cutoffs(day) AS (VALUES ('2024-10-01'), ('2024-11-01'), ('2024-12-01'), ('2025-01-01')),
counting AS (
    SELECT per_id, modifiedon, loadedon FROM person
    WHERE per_or_bus_flg = 'B' AND NOT deleteflag
    UNION ALL
    SELECT per_id, modifiedon, loadedon FROM person_attr
    SEMI JOIN latest_attribute_versions USING (per_id, char_type_cd, effdt)
    SEMI JOIN live_businesses USING (per_id) SEMI JOIN registrations USING (per_id)
    UNION ALL
    SELECT field_code[10:], modifiedon, loadedon FROM ref_data
    WHERE NOT deleteflag AND field_code[:9] IN ('CM-DATAC|', 'CM-DATAA|', 'CM-MTROP|')
      AND field_code[10:11] <> 'ZZ')
SELECT * FROM party WHERE partyidentifier IN (
    SELECT per_id FROM counting, cutoffs WHERE modifiedon < day::DATE AND day::DATE <= loadedon)
