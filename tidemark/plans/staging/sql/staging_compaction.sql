SELECT * FROM person_attr
WHERE per_id IS NOT NULL AND char_type_cd IS NOT NULL AND effdt IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY per_id, char_type_cd, effdt
    ORDER BY modifiedon DESC, loadedon DESC, deleteflag DESC,
             adhoc_char_val DESC, char_val DESC, char_val_fk1 DESC)
