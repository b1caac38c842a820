WITH ordered AS (
    SELECT id, pair, collected_at, trend,
        lag(trend) OVER (PARTITION BY pair ORDER BY collected_at, source_ts ASC NULLS FIRST, id) AS prev_trend
    FROM quote_history WHERE collected_at IS NOT NULL AND trend IS NOT NULL
)
SELECT id, pair, collected_at, prev_trend, trend FROM ordered
WHERE prev_trend IS NOT NULL AND prev_trend <> trend
