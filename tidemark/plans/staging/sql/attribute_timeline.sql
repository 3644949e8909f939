WITH trimmed AS (
    SELECT *, trim(CASE char_type_cd WHEN 'CM-EPMTY' THEN char_val
                                     WHEN 'CM-SIC' THEN char_val_fk1
                                     ELSE adhoc_char_val END, ' ') AS text
    FROM person_attr
    WHERE char_type_cd IN ('CM-VATRN', 'CM-NOEMP', 'CM-EPMTY', 'CM-SIC')
      AND per_id IS NOT NULL AND effdt IS NOT NULL
), versions AS (
    SELECT per_id, char_type_cd, effdt,
           CASE WHEN bool_or(deleteflag OR (NOT deleteflag AND coalesce(text, '') = '')) THEN NULL
                ELSE max(text) FILTER (NOT deleteflag) END AS value
    FROM trimmed
    GROUP BY ALL
    HAVING bool_or(NOT deleteflag)
), openings AS (
    SELECT * FROM versions
    WINDOW w AS (PARTITION BY per_id, char_type_cd ORDER BY effdt)
    QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT per_id, char_type_cd, effdt AS valid_from,
       lead(effdt) OVER (PARTITION BY per_id, char_type_cd ORDER BY effdt) AS valid_to, value
FROM openings
