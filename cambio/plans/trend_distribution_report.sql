SELECT trend, count(*) AS n_quotes FROM quote_history GROUP BY trend
