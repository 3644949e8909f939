-- uses: attribute_pivot, case_insolvency_dates
SELECT 'numberofemployees' AS field, per_id, NULL::BIGINT AS case_id, employees_value AS raw_value
FROM attribute_pivot
WHERE employees_state = 'set'
  AND (NOT regexp_full_match(employees_value, '[+-]?\d+')
       OR try_cast(employees_value AS INTEGER) IS NULL)
UNION ALL
SELECT 'liquidationdate', NULL, case_id, adhoc_char_val
FROM case_insolvency_dates
WHERE adhoc_char_val IS NOT NULL AND liquidationdate IS NULL
