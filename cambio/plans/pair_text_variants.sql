WITH known AS (SELECT DISTINCT symbol || '-BRL' AS pair FROM instruments)
SELECT r.pair, k.pair AS canonical, count(DISTINCT r.seq) AS n_rows
FROM quote_records r JOIN known k ON upper(regexp_replace(r.pair, '^\s+|\s+$', '', 'g')) = k.pair
WHERE r.pair IS NOT NULL AND r.pair NOT IN (SELECT pair FROM known)
GROUP BY r.pair, k.pair
