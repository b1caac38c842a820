SELECT * FROM quote_history
