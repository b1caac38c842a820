WITH records AS (
    SELECT * FROM quote_records QUALIFY row_number() OVER (PARTITION BY seq) = 1
),
first_rows AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY collected_at, pair, source_ts ORDER BY seq) = 1
),
clean AS (
    SELECT seq, pair, name, bid, ask, high, low, abs_change, pct_change, source_ts, collected_at,
        CASE WHEN isnan(ask) OR isnan(bid) THEN NULL
             ELSE round_even((ask - bid) * 10000.0, 0) / 10000.0 + 0.0 END AS spread,
        CASE WHEN pct_change IS NULL OR isnan(pct_change) THEN 'estável'
             WHEN pct_change > 0.5 THEN 'alta'
             WHEN pct_change < -0.5 THEN 'baixa'
             ELSE 'estável' END AS trend
    FROM first_rows
    WHERE bid > 0 AND ask > 0 AND NOT isnan(bid) AND NOT isnan(ask)
)
SELECT * FROM clean
