-- uses: latest_attribute_versions
WITH trimmed AS (
    SELECT *, trim(CASE char_type_cd WHEN 'CM-EPMTY' THEN char_val
                                     WHEN 'CM-SIC' THEN char_val_fk1
                                     ELSE adhoc_char_val END, ' ') AS text
    FROM latest_attribute_versions
), decided AS (
    SELECT per_id, char_type_cd AS code, max(modifiedon) AS modifiedon,
           CASE WHEN bool_or(deleteflag OR (NOT deleteflag AND coalesce(text, '') = ''))
                THEN 'clear' ELSE 'set' END AS state,
           CASE WHEN state = 'set' THEN max(text) FILTER (NOT deleteflag) END AS chosen
    FROM trimmed
    GROUP BY per_id, char_type_cd
)
SELECT per_id,
       coalesce(max(state) FILTER (code = 'CM-VATRN'), 'keep') AS vat_state,
       max(chosen) FILTER (code = 'CM-VATRN') AS vat_value,
       coalesce(max(state) FILTER (code = 'CM-NOEMP'), 'keep') AS employees_state,
       max(chosen) FILTER (code = 'CM-NOEMP') AS employees_value,
       coalesce(max(state) FILTER (code = 'CM-EPMTY'), 'keep') AS type_state,
       max(chosen) FILTER (code = 'CM-EPMTY') AS type_value,
       coalesce(max(state) FILTER (code = 'CM-SIC'), 'keep') AS sic_state,
       max(chosen) FILTER (code = 'CM-SIC') AS sic_value,
       max(modifiedon) AS modifiedon
FROM decided
GROUP BY per_id
