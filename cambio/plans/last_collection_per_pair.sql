SELECT pair, max(collected_at) AS last_collected_at FROM quote_history GROUP BY pair
