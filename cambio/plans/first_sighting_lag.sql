WITH lags AS (
    SELECT pair, (epoch_us(collected_at) - epoch_us(source_ts)) / 1e6 AS lag
    FROM quote_history WHERE source_ts IS NOT NULL AND collected_at IS NOT NULL
)
SELECT pair, count(*) AS n_quotes, min(lag) AS min_lag_s, max(lag) AS max_lag_s, avg(lag) AS avg_lag_s
FROM lags GROUP BY pair
