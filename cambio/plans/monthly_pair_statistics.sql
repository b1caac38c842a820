SELECT pair, source_month,
    count(*) AS n_quotes,
    CASE WHEN count(bid) = 0 THEN NULL ELSE CAST(CAST(sign(CAST(sum(bid * 1000000) AS HUGEINT)) * ((abs(CAST(sum(bid * 1000000) AS HUGEINT)) * 2 + (count(bid) * 100)) // (2 * (count(bid) * 100))) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) END AS avg_bid,
    CAST(round(min(bid), 4) AS DECIMAL(18,4)) AS min_bid,
    CAST(round(max(bid), 4) AS DECIMAL(18,4)) AS max_bid,
    CAST(CASE WHEN count(pct_change) = 0 THEN NULL ELSE CAST(CAST(sign(CAST(sum(pct_change * 10000) AS HUGEINT)) * ((abs(CAST(sum(pct_change * 10000) AS HUGEINT)) * 2 + (count(pct_change) * 1)) // (2 * (count(pct_change) * 1))) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) END AS DECIMAL(8,4)) AS avg_pct_change
FROM quote_history
GROUP BY pair, source_month
