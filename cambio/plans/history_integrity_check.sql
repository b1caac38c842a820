SELECT
    (SELECT count(*) FROM quote_history) AS n_rows,
    (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM quote_history GROUP BY id)) AS duplicate_ids,
    (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM quote_history
        WHERE source_ts IS NOT NULL GROUP BY pair, source_ts)) AS duplicate_keys,
    (SELECT count(*) FROM quote_history WHERE pair IS NULL) AS null_pairs,
    (SELECT count(*) FROM quote_history
        WHERE trend IS NULL OR trend NOT IN ('alta', 'baixa', 'estável')) AS unknown_trends,
    (SELECT count(*) FROM quote_history
        WHERE source_month IS DISTINCT FROM CAST(date_trunc('month', source_ts) AS DATE)) AS month_mismatch
