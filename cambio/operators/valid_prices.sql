WITH records AS (
    SELECT * FROM quote_records QUALIFY row_number() OVER (PARTITION BY seq) = 1
),
first_rows AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY collected_at, pair, source_ts ORDER BY seq) = 1
)
SELECT * FROM records WHERE bid > 0 AND ask > 0 AND NOT isnan(bid) AND NOT isnan(ask)
