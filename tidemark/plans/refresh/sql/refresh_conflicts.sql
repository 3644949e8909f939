-- uses: refresh_candidates
WITH cells AS (
    SELECT *
    FROM (SELECT fkpartyidentifier,
                 COLUMNS(* EXCLUDE (fkpartyidentifier, vat_state, employees_state, type_state))
                     ::VARCHAR
          FROM refresh_candidates)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (fkpartyidentifier))))
)
SELECT fkpartyidentifier, field, count(DISTINCT [value]) AS value_count, count(*) AS candidates,
       fkpartyidentifier IN (SELECT fkpartyidentifier FROM business_changes
                             INTERSECT
                             SELECT fkpartyidentifier FROM provider_changes) AS both_branches
FROM cells
GROUP BY fkpartyidentifier, field
HAVING value_count > 1
