SELECT id, pair, name, bid, pct_change, trend, collected_at FROM quote_history
WHERE collected_at IS NOT NULL AND collected_at <= TIMESTAMP '2024-09-01 00:00:00'
QUALIFY collected_at = max(collected_at) OVER (PARTITION BY pair)
ORDER BY pair
