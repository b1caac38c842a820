WITH quotes AS (
    SELECT pair, CAST(source_ts AS DATE) AS day, bid,
           row_number() OVER (PARTITION BY pair, CAST(source_ts AS DATE) ORDER BY source_ts DESC, id DESC) AS place
    FROM quote_history
    WHERE source_ts IS NOT NULL AND bid IS NOT NULL
), closes AS (
    SELECT pair, day, bid FROM quotes WHERE place = 1
), calendar AS (
    SELECT pair, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM closes), INTERVAL 1 DAY)) AS DATE) AS day
    FROM closes GROUP BY pair
), prices AS (
    SELECT pair, day, last_value(bid IGNORE NULLS) OVER (PARTITION BY pair ORDER BY day) AS price_brl, bid IS NULL AS carried
    FROM calendar LEFT JOIN closes USING (pair, day)
)
SELECT p.pair, p.day, p.price_brl, CAST(p.price_brl AS DOUBLE) / nullif(CAST(usd.price_brl AS DOUBLE), 0) AS price_usd, p.carried
FROM prices p LEFT JOIN prices usd ON usd.pair = 'USD-BRL' AND usd.day = p.day
