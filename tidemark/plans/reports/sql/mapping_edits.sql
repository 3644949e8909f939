WITH cells AS (
    SELECT * FROM (FROM mapping_details WHERE map_id IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (map_id, detail_seq))))
)
SELECT map_id, detail_seq, field, lag(value) OVER w AS old_value, value AS new_value
FROM cells
WINDOW w AS (PARTITION BY map_id, field ORDER BY detail_seq)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
