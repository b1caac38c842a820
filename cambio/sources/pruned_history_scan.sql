SELECT * FROM quote_history
WHERE source_month BETWEEN DATE '2024-03-01' AND DATE '2024-05-01'
