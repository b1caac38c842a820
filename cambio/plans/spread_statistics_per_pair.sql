SELECT pair, count(spread) AS n_spreads,
    CASE WHEN count(spread) = 0 THEN NULL ELSE CAST(CAST(sign(CAST(sum(spread * 1000000) AS HUGEINT)) * ((abs(CAST(sum(spread * 1000000) AS HUGEINT)) * 2 + (count(spread) * 100)) // (2 * (count(spread) * 100))) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) END AS avg_spread,
    min(spread) AS min_spread, max(spread) AS max_spread,
    count(*) FILTER (WHERE spread < 0) AS crossed
FROM quote_history GROUP BY pair
