WITH records AS (
    SELECT * FROM quote_records QUALIFY row_number() OVER (PARTITION BY seq) = 1
),
first_rows AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY collected_at, pair, source_ts ORDER BY seq) = 1
)
SELECT seq, CASE WHEN isnan(ask) OR isnan(bid) THEN NULL ELSE round_even((ask - bid) * 10000.0, 0) / 10000.0 + 0.0 END AS spread FROM records
