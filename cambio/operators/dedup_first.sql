WITH records AS (
    SELECT * FROM quote_records QUALIFY row_number() OVER (PARTITION BY seq) = 1
),
first_rows AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY collected_at, pair, source_ts ORDER BY seq) = 1
)
SELECT seq, pair, name, bid, ask, high, low, abs_change, pct_change, source_ts, collected_at FROM first_rows
