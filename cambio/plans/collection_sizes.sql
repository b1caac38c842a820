SELECT collected_at, count(*) AS n_rows, count(DISTINCT pair) AS n_pairs,
    min(id) AS first_id, max(id) AS last_id
FROM quote_history GROUP BY collected_at
