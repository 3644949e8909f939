WITH newest AS (
    SELECT DISTINCT case_id, adhoc_char_val, seq_num, trim(adhoc_char_val, ' ') AS text
    FROM case_attr
    WHERE char_type_cd = 'CM-INSDT' AND NOT deleteflag AND case_id IS NOT NULL
    QUALIFY seq_num = max(seq_num) OVER (PARTITION BY case_id)
)
SELECT case_id, adhoc_char_val, seq_num,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND NOT starts_with(text, '0000')
            THEN try_cast(text AS TIMESTAMP) END AS liquidationdate
FROM newest
