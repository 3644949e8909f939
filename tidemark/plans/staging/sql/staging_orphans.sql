WITH orphans(child_table, missing_key) AS (
    SELECT 'person_attr', per_id FROM person_attr ANTI JOIN person USING (per_id)
    UNION ALL
    SELECT 'person_child', per_id FROM person_child ANTI JOIN person USING (per_id)
    UNION ALL
    SELECT 'case_attr', a.case_id::VARCHAR
    FROM case_attr a ANTI JOIN person_child c ON c.case_id = a.case_id AND c.kind = 'case'
    UNION ALL
    SELECT 'organisation', fkpartyidentifier::VARCHAR
    FROM organisation ANTI JOIN party ON skpartyidentifier = fkpartyidentifier
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
