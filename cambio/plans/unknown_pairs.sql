SELECT pair, count(DISTINCT seq) AS n_rows FROM quote_records
WHERE pair IS NOT NULL AND pair NOT IN (SELECT symbol || '-BRL' FROM instruments)
GROUP BY pair
