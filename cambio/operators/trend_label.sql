WITH records AS (
    SELECT * FROM quote_records QUALIFY row_number() OVER (PARTITION BY seq) = 1
),
first_rows AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY collected_at, pair, source_ts ORDER BY seq) = 1
)
SELECT seq, CASE WHEN pct_change IS NULL OR isnan(pct_change) THEN 'estável' WHEN pct_change > 0.5 THEN 'alta' WHEN pct_change < -0.5 THEN 'baixa' ELSE 'estável' END AS trend FROM records
