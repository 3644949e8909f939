WITH staged AS (
    SELECT 'person' AS source_table, modifiedon, loadedon FROM person
    UNION ALL SELECT 'person_attr', modifiedon, loadedon FROM person_attr
    UNION ALL SELECT 'ref_data', modifiedon, loadedon FROM ref_data
)
SELECT source_table, loadedon::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (modifiedon::DATE < loadedon::DATE) AS missed_count,
       max(loadedon::DATE - modifiedon::DATE) AS max_days_late
FROM staged
WHERE modifiedon IS NOT NULL AND loadedon IS NOT NULL
GROUP BY ALL
