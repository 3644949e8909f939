WITH names AS (
    SELECT DISTINCT trim(regexp_replace(
        translate(organisationname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^a-z0-9\x{80}-\x{10FFFF}]+', ' ', 'g'), ' ') AS name
    FROM organisation
), pieces AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substr(name, unnest(range(1, length(name) - 1)), 3) AS piece
          FROM names)
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING similarity >= 0.8::DOUBLE
