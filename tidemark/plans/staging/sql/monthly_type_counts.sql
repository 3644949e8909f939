-- uses: attribute_timeline, live_businesses
WITH months AS (
    SELECT last_day(DATE '2021-01-01' + INTERVAL (n) MONTH) AS month_end FROM range(48) r(n)
), standing AS (
    SELECT month_end, per_id,
           max(value) FILTER (char_type_cd = 'CM-EPMTY') AS type_value,
           max(value) FILTER (char_type_cd = 'CM-NOEMP') AS employees
    FROM attribute_timeline
    JOIN live_businesses USING (per_id)
    JOIN months ON valid_from <= month_end AND coalesce(valid_to, DATE 'infinity') > month_end
    GROUP BY ALL
)
SELECT month_end, type_value, count(*) AS business_count,
       coalesce(sum(try_cast(employees AS INTEGER))
                FILTER (regexp_full_match(employees, '[+-]?\d+')), 0)::BIGINT AS employee_sum
FROM standing
WHERE type_value IS NOT NULL
GROUP BY ALL
