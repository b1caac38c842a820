SELECT pair, CAST(source_ts AS DATE) AS source_day, count(*) AS n_quotes,
    arg_min(bid, (source_ts, id)) AS open_bid,
    arg_max(bid, (source_ts, id)) AS close_bid,
    min(bid) AS low_bid, max(bid) AS high_bid
FROM quote_history
WHERE source_ts IS NOT NULL AND bid IS NOT NULL
GROUP BY pair, CAST(source_ts AS DATE)
