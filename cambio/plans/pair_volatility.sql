SELECT pair, CAST(source_ts AS DATE) AS source_day, count(*) AS n_quotes,
       CAST(max(bid) - min(bid) AS DOUBLE) / nullif(CAST(sum(bid) AS DOUBLE) / count(*), 0) AS volatility
FROM quote_history
WHERE source_ts IS NOT NULL AND bid IS NOT NULL
GROUP BY ALL
